"""Reading CSV and Parquet extracts with fixed schemas; aligning drifted extracts."""

from __future__ import annotations

from kirana.sources.extracts import read_extract, union_extracts


def test_csv_keeps_malformed_lines(spark, scratch_dir):
    path = f"{scratch_dir}/refunds.csv"
    # made-up refund rows; the second line is deliberately malformed
    with open(path, "w") as fh:
        fh.write("refund_id,order_id,line_no,status,reason,refund_amount,requested_at,updated_at\n")
        fh.write("1,10,1,REQUESTED,late,,2024-01-02 10:00:00,2024-01-02 10:00:00\n")
        fh.write("two,10,x,APPROVED\n")
    df = read_extract(spark, path, "csv", "refund_requests")
    rows = sorted(df.collect(), key=lambda r: r["_corrupt_record"] or "")
    assert len(rows) == 2
    assert rows[0]["refund_id"] == 1 and rows[0]["_corrupt_record"] is None
    assert rows[1]["_corrupt_record"] == "two,10,x,APPROVED"


def test_parquet_round_trip_and_union_by_name(spark, scratch_dir):
    a = spark.createDataFrame([(1, "x")], "refund_id long, status string")
    b = spark.createDataFrame([(2, "y", 5.0)], "refund_id long, state string, refund_amount double")
    out = union_extracts([a, b], {"state": "status"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (2, "y", 5.0)]
    a.write.parquet(f"{scratch_dir}/p")
    back = read_extract(spark, f"{scratch_dir}/p", "parquet", "refund_requests")
    assert back.count() == 1 and back.columns[0] == "refund_id"
