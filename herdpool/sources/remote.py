"""Client for remote shares served over the open Delta Sharing protocol.

The driver requests listings directly and streams manifests to the shared scratch directory for executors to parse.
Executors also download the data files to that directory before scanning them, so long-running jobs do not fail when
the presigned URLs expire.
"""

import json
import shutil
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from urllib.parse import quote, urlencode, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from herdpool.sources.shares import (
    Manifest,
    Share,
    ShareError,
    TableName,
    read_manifest,
    tables_on_page,
)
from herdpool.storage import files
from herdpool.storage.scratch import scratch_folder, shared_folder

_CAPABILITIES_HEADER = "delta-sharing-capabilities"
_TIMEOUT_SECONDS = 120
_BLOCK_BYTES = 2**22


class RemoteShare(Share):
    """Read shared tables using a recipient's credential file (JSON with ``endpoint`` and ``bearerToken``).

    ``opener`` must be compatible with ``urllib.request.urlopen``; override it to use a proxy, for example.
    Tables served only in Delta format require the open-source Spark connector on the classpath.
    """

    def __init__(
        self, spark: SparkSession, credential_file: str, opener: Callable = urlopen
    ):
        super().__init__(spark)
        profile = json.loads(files.read_text(spark, credential_file))
        if missing_fields := [
            field for field in ("endpoint", "bearerToken") if not profile.get(field)
        ]:
            raise ShareError(
                f"{credential_file} has no {' and no '.join(missing_fields)}."
            )
        self._credential_file = credential_file
        self._opener = opener
        self._endpoint = _validate_http_url(profile["endpoint"]).rstrip("/")
        self._token = profile["bearerToken"]

    def list_tables(self) -> list[TableName]:
        share_names = (
            item.get("name")
            for page in self._pages("shares")
            for item in page.get("items") or []
        )
        return [
            table
            for share in dict.fromkeys(filter(None, share_names))
            for page in self._pages("shares", share, "all-tables")
            for table in tables_on_page(page)
        ]

    def scan_table(self, table: TableName) -> DataFrame:
        if manifest := self._manifest(table):
            return manifest.scan(self.spark, self._download(manifest.urls))
        if any("." in part for part in table):
            raise ShareError(
                f"The connector's dotted address cannot name {tuple(table)}."
            )
        reader = self.spark.read.format("deltaSharing").option(
            "responseFormat", "delta"
        )
        return reader.load(f"{self._credential_file}#{'.'.join(table)}")

    def snapshot(self, table: TableName) -> str | None:
        """Hash the schema and file IDs, if available. Unlike presigned URLs, file IDs are stable across requests."""
        manifest = self._manifest(table)
        if not manifest or manifest.files["id"].null_count:
            return None
        return sha256(
            repr((manifest.schema, sorted(manifest.files["id"].to_pylist()))).encode()
        ).hexdigest()

    def _manifest(self, table: TableName) -> Manifest | None:
        """Fetch the table's manifest, or return None if the server responds in Delta format."""
        route = (
            "shares",
            table.share,
            "schemas",
            table.schema,
            "tables",
            table.name,
            "query",
        )
        with self._request(route, body=b"{}") as response:
            if (
                "responseformat=delta"
                in response.headers.get(_CAPABILITIES_HEADER, "").lower()
            ):
                return None
            with files.TemporaryFolder(
                self.spark, shared_folder(self.spark)
            ) as temp_dir:
                files.create_file(
                    self.spark,
                    f"{temp_dir}/manifest",
                    iter(lambda: response.read(_BLOCK_BYTES), b""),
                )
                return read_manifest(self.spark, table, f"{temp_dir}/manifest")

    def _pages(self, *route: str) -> Iterator[dict]:
        page_token, seen_tokens = None, set()
        while page_token not in seen_tokens:
            seen_tokens.add(page_token)
            with self._request(
                route, query={"pageToken": page_token} if page_token else None
            ) as response:
                page = json.load(response)
            yield page
            if not (page_token := page.get("nextPageToken")):
                return
        raise ShareError(f"The listing of {'/'.join(route)} runs in a loop.")

    def _request(
        self,
        route: tuple[str, ...],
        query: dict | None = None,
        body: bytes | None = None,
    ):
        url = "/".join([self._endpoint, *(quote(part, safe="") for part in route)])
        headers = {
            "Content-Type": "application/json",
            _CAPABILITIES_HEADER: "responseformat=parquet,delta",
        }
        request = Request(f"{url}?{urlencode(query)}" if query else url, body, headers)
        request.add_unredirected_header("Authorization", f"Bearer {self._token}")
        return self._opener(request, timeout=_TIMEOUT_SECONDS)

    def _download(self, urls: list[str]) -> list[str]:
        if not urls:
            return []
        download_dir = files.qualify_path(
            self.spark, scratch_folder(self.spark, "download")
        )
        file_names = [f"part-{index:08d}.parquet" for index in range(len(urls))]
        pending = self.spark.createDataFrame(
            pa.table({"url": list(map(_validate_http_url, urls)), "name": file_names})
        )
        downloaded = pending.mapInArrow(
            partial(_fetch_batches, folder=download_dir, opener=self._opener),
            pending.schema,
        )
        downloaded.write.format("noop").mode("append").save()
        return [f"{download_dir}/{name}" for name in file_names]


def _validate_http_url(url: str) -> str:
    """Reject non-HTTP(S) URLs so that a server cannot make executors read local files."""
    if urlsplit(url).scheme not in ("https", "http"):
        raise ShareError(
            f"Refusing an address with the scheme {urlsplit(url).scheme!r}."
        )
    return url


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], folder: str, opener: Callable
) -> Iterator[pa.RecordBatch]:
    fs, path = files.task_filesystem(folder)
    fs.create_dir(path)
    for batch in batches:
        for file in batch.to_pylist():
            with opener(Request(file["url"]), timeout=_TIMEOUT_SECONDS) as response:
                with files.whole_file(fs, f"{path}/{file['name']}") as output_stream:
                    shutil.copyfileobj(response, output_stream, _BLOCK_BYTES)
        yield batch
