from pyspark.sql.functions import col, count_if, xxhash64

from herdpool.llm.prefilter import bloom_prefilter


def test_ten_million_keys_give_no_false_negatives_and_few_false_positives(spark):
    def make_keys_df(start: int, end: int, step: int = 1):
        return spark.range(start, end, step).select("id", xxhash64("id").alias("key"))

    filtered_df = bloom_prefilter(
        make_keys_df(-(10**7), 10**7, 100), make_keys_df(0, 10**7), "key"
    )
    n_true_positives, n_false_positives = filtered_df.agg(
        count_if(col("id") >= 0), count_if(col("id") < 0)
    ).first()
    assert n_true_positives == 100_000 and n_false_positives < 1_000
