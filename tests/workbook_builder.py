"""Build test XLSX files that mimic third-party output, independently of the package's own writer."""

import io
import zipfile
from xml.sax.saxutils import escape

from herdpool.template import DATA_SHEETS

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """The attributes and content of a cell as XML, such as ``t="e"><v>#N/A</v>``."""


def make_checklist_sheet(**statuses) -> dict[int, list]:
    """Return a Checklist sheet that marks every data sheet as completed unless overridden in ``statuses``."""
    return {
        1: [None, *DATA_SHEETS],
        2: ["Status", *(statuses.get(sheet, "Completed") for sheet in DATA_SHEETS)],
    }


def build_workbook(
    sheets: dict[str, dict[int, list]], date1904: bool = False, omit_part: str = ""
) -> bytes:
    """Build XLSX bytes from ``{sheet: {row number: values}}``. Text uses shared strings; None cells are skipped."""
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<x:c r="{address}" {value}</x:c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return (
                f'<x:c r="{address}" t="s"><x:v>{len(shared_strings) - 1}</x:v></x:c>'
            )
        return "" if value is None else f'<x:c r="{address}"><x:v>{value}</x:v></x:c>'

    def render_relationships(targets: dict[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="{target}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for target, rel_type in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'

    namespaces = (
        f'xmlns="{_MAIN_NS}" xmlns:x="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"'
    )
    sheet_paths = {
        name: f"/xl/tabs/{len(sheets) - index}.xml" for index, name in enumerate(sheets)
    }
    parts = {}
    for name, rows in sheets.items():
        rows_xml = "".join(
            f'<row r="{n}">{"".join(render_cell(f"{chr(65 + i)}{n}", value) for i, value in enumerate(values))}</row>'
            for n, values in rows.items()
        )
        parts[sheet_paths[name][1:]] = (
            f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{path}"/>' for name, path in sheet_paths.items()
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": render_relationships({"xl/book.xml": "officeDocument"}),
        "xl/book.xml": (
            f'<workbook {namespaces}><workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/book.xml.rels": render_relationships(
            {
                "texts.xml": "sharedStrings",
                **dict.fromkeys(sheet_paths.values(), "worksheet"),
            }
        ),
        "xl/texts.xml": f"<sst {namespaces}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(parts.keys() - {omit_part}):
            archive.writestr(path, parts[path])
    return buffer.getvalue()
