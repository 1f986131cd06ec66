from candlewick.operators import history as H
from candlewick.plans import crawl as PC
from candlewick.plans import evaluation as PE
from candlewick.plans import features as PF
from candlewick.plans import ingest as PI
from candlewick.sources import kline_pages as KP


def norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)


def test_overwrite_replaces_only_crawled_partitions(spark, sf_mid, tmp_path):
    out = str(tmp_path / "history")
    written = PI.overwrite_history_partitions(spark, sf_mid, output=out)
    want = H.overwrite_partitions(spark.read.parquet(f"{sf_mid}/klines.parquet"),
                                  KP.decode_pages(spark.read.parquet(f"{sf_mid}/kline_pages.parquet")))
    cols = KP.HISTORY_COLUMNS
    assert norm(written.select(*cols).collect()) == norm(want.select(*cols).collect())


def test_merge_rerun_is_idempotent(spark, sf_mid, tmp_path):
    out = str(tmp_path / "merged")
    first = norm(PI.merge_history_klines(spark, sf_mid, output=out).select(*KP.HISTORY_COLUMNS).collect())
    second = norm(PI.merge_history_klines(spark, sf_mid, output=out).select(*KP.HISTORY_COLUMNS).collect())
    assert first == second and len(first) == PI.merge_history_klines(spark, sf_mid).count()


def test_backfill_written_partitioned(spark, sf_mid, tmp_path):
    out, bad = str(tmp_path / "backfill"), str(tmp_path / "quarantine")
    rows = PC.crawl_history_backfill(spark, sf_mid, output=out, quarantine_output=bad)
    assert rows.count() == PC.crawl_history_backfill(spark, sf_mid).count()
    import os
    assert any(d.startswith("symbol=") for d in os.listdir(out))
    assert spark.read.parquet(bad).count() == PC.kline_page_quarantine(spark, sf_mid).count()


def test_tables_written_and_rerun_unchanged(spark, sf_mid, tmp_path):
    for name, job in [("features", PF.candle_features), ("dedupe", PE.dedupe_predictions)]:
        out = str(tmp_path / name)
        a = norm(job(spark, sf_mid, output=out).collect())
        b = norm(job(spark, sf_mid, output=out).collect())
        assert a == b and len(a) == job(spark, sf_mid).count()


def test_crawl_has_no_page_limit_and_reports_a_stuck_cursor():
    from candlewick.operators.backfill import crawl_slice
    pages = list(crawl_slice(lambda s, i, start, end, n: (200, f"[[{start}]]"), "A", "1m", 0, 10_050, limit=1))
    assert len(pages) == 10_050 and pages[-1][-1] is None
    stuck = list(crawl_slice(lambda s, i, start, end, n: (200, "[[3]]"), "A", "1m", 0, 99, limit=1))
    assert len(stuck) == 3 and "cursor" in stuck[-1][-1]
