import numpy as np
import pyarrow as pa

from emberline.llm.parcels import BucketShuffle

RECORDS = 60_000
VALUES = 20_000
BUCKETS = 27
SENDERS = 9


def test_equal_keys_are_colocated_with_few_shuffle_rows_per_partition(spark):
    shuffle = BucketShuffle(np.dtype([("number", "<i8")]), BUCKETS)

    def pack_partition(batches):
        numbers = np.concatenate([batch["id"].to_numpy() for batch in batches])
        yield shuffle.pack(numbers % VALUES, numbers)

    def reduce_bucket(numbers):
        return pa.record_batch({"numbers": [numbers.tolist()]})

    packed_df = spark.range(0, RECORDS, 1, SENDERS).mapInArrow(
        pack_partition, shuffle.schema
    )
    bucket_ids = [row.bucket for row in packed_df.collect()]
    assert len(bucket_ids) <= SENDERS * BUCKETS and len(set(bucket_ids)) == BUCKETS

    buckets = [
        row.numbers
        for row in shuffle.deliver(
            packed_df, reduce_bucket, "numbers array<long>"
        ).collect()
    ]
    assert len(buckets) == BUCKETS
    assert sorted(number for bucket in buckets for number in bucket) == list(
        range(RECORDS)
    )
    assert (
        sum(len({number % VALUES for number in bucket}) for bucket in buckets) == VALUES
    )


def test_records_round_trip_as_primitive_arrays_in_one_shuffle_with_many_buckets(
    spark, capsys
):
    record_dtype = np.dtype([("path", "<u4"), ("key", "<i8"), ("maximal", "?")])
    records = np.array(
        [(2**32 - 1, -(2**63), True), (2**31, 2**63 - 1, False)], record_dtype
    )
    shuffle = BucketShuffle(record_dtype, 100_000)

    def pack_partition(_):
        for batch in (records, records[:0]):
            yield shuffle.pack(
                batch["key"], *(batch[name] for name in record_dtype.names)
            )

    def reduce_bucket(path, key, maximal):
        return pa.record_batch(
            {"path": path.astype(np.int64), "key": key, "maximal": maximal}
        )

    packed_df = spark.range(0, 2, 1, 2).mapInArrow(pack_partition, shuffle.schema)
    column_types = [dtype for _, dtype in packed_df.dtypes]
    assert column_types == ["bigint", "array<int>", "array<bigint>", "array<boolean>"]
    shuffled_df = shuffle.deliver(
        packed_df, reduce_bucket, "path long, key long, maximal boolean"
    )
    shuffled_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, shuffled_df.collect())) == sorted(2 * records.tolist())
