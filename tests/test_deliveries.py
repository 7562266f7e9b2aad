"""CSV delivery parsing against a character-by-character reading of the files."""

from __future__ import annotations

import datetime

from reviewkit.plans import review_table
from reviewkit.plans.jobs import run_job
from reviewkit.sources.delivery import bad_records, good_records, parse_deliveries
from tests.csv_plain_reader import plain_records


def _lines(spark, files):
    at = datetime.datetime(2012, 11, 1, 12, 0, 0)
    rows = [(name, i + 1, line, at) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, delivered_at timestamp_ntz")


HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"


def test_edge_records(spark):
    # Invented delivery files: quoting, a multi-line record, a BOM, CR LF endings and bad fields.
    files = {
        "a.csv": [
            HEADER,
            '1,P1,U1,"Lee, A",0,0,5,1293839999,ok,"good ""tea""',
            'second line, still text"',
            "2,P2,#U3,  Bo ,0,0, 5,1293840000,x,y",
            "",
            "3,P3,U4,Cy,0,0,4,never,x,y",
            "4,P4",
            "5,P5,U5,Dee,,,,,,",
        ],
        "b.csv": ["\ufeff" + HEADER + "\r", "6,P6,U6,Ed,1,2,3,99,s,t\r", "7,P7,U7,Fy,1,2,3,99,s,\r"],
    }
    parsed = parse_deliveries(_lines(spark, files)).cache()
    good = {r.review_id: r for r in good_records(parsed).collect()}
    bad = {(r.file_name, r.line_no): r for r in bad_records(parsed).collect()}
    assert sorted(good) == [1, 5, 6, 7]
    assert good[1].profile_name == "Lee, A"
    assert good[1].text == 'good "tea"\nsecond line, still text'
    assert good[1].line_no == 2
    assert good[5].score is None and good[5].text is None and good[5].profile_name == "Dee"
    assert good[6].text == "t" and good[7].text is None
    assert bad[("a.csv", 4)].reason == "number"
    assert bad[("a.csv", 6)].reason == "number"
    assert bad[("a.csv", 7)].reason == "fields" and bad[("a.csv", 7)].raw == "4,P4"
    assert len(bad) == 3


def test_upsert_takes_last_delivery(spark, sf01):
    merged = {r.review_id: r for r in review_table.reviews_upsert_from_csv(spark, sf01).collect()}
    good, _ = plain_records(sf01)
    last = {}
    for row in sorted(good, key=lambda r: (r[12], r[10], r[11])):
        if row[0] is not None:
            last[row[0]] = row
    base_ids = {r.review_id for r in spark.read.parquet(f"{sf01}/product_reviews.parquet").select("review_id").collect()}
    assert set(merged) == base_ids | set(last)
    for rid, row in last.items():
        assert merged[rid].from_delivery
        assert tuple(merged[rid])[:10] == tuple(row[:10])
    assert sum(1 for r in merged.values() if not r.from_delivery) == len(base_ids - set(last))
    again = {r.review_id: tuple(r) for r in review_table.reviews_upsert_from_csv(spark, sf01).collect()}
    assert again == {k: tuple(v) for k, v in merged.items()}


def test_pairs_export_from_the_command_line_jobs(spark, tmp_path):
    # Invented reviews: two users like the same three products.
    rows = [f"{i},P{i % 3},U{i // 3},,0,0,5,1293840000,,good" for i in range(6)]
    (tmp_path / "in.csv").write_text("\n".join(rows))
    out = tmp_path / "out"
    pairs = run_job(spark, "similar-user-pairs-tsv", str(tmp_path / "in.csv"), str(out))
    assert [(r.user_a, r.user_b, r.n_matches) for r in pairs.collect()] == [("U0", "U1", 3)]
    lines = "".join(p.read_text() for p in sorted((out / "export").glob("part-*")))
    assert lines == "U0\tU1\tP0,P1,P2\n"
