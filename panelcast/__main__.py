"""Command line: ``python -m panelcast <job> --data DIR [--out DIR]``.

Runs one job over a folder holding store_sales, store_features and
store_info parquet tables and either shows the first rows of its result or
writes it as parquet under ``--out``.  ``python -m panelcast --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import logging
import sys

from panelcast.plans import evaluation, ingest, panel, preparation, quality, reports, training
from panelcast.session import build_session
from panelcast.streaming import sales as streams

JOBS = {
    "panel": panel.build_training_panel,
    "train": training.forecast_training_run,
    "dashboard": training.dashboard_model_comparison,
    "backtest": training.rolling_origin_backtest,
    "leaderboard": training.compare_models,
    "lag-gain": training.lag_feature_gain,
    "importance": training.forest_feature_importance,
    "score": training.score_test_rows,
    "audit": evaluation.row_audit,
    "holdout": evaluation.holdout_rmse,
    "national-decomposition": reports.national_sales_decomposition,
    "series-decomposition": reports.seasonal_decomposition_by_series,
    "store-decomposition": reports.store_decomposition,
    "anomalies": reports.residual_anomalies,
    "top-departments": reports.top_departments_per_store,
    "holiday-lift": reports.holiday_week_lift,
    "duplicates": quality.duplicate_sales_keys,
    "late-rows": quality.late_arrivals,
    "covariate-profile": quality.covariate_quality_profile,
    "series-profile": quality.series_profile,
    "medians": preparation.covariate_medians,
    "ingest-sales": ingest.ingest_sales_files,
    "ingest-features": ingest.ingest_feature_files,
    "ingest-stores": ingest.ingest_store_files,
    "stream-ingest": streams.stream_sales_ingest,
    "stream-store-weeks": streams.stream_store_week_totals,
    "stream-series-features": streams.stream_series_latest_features,
    "resume-panel": streams.resume_panel_build,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder of the input parquet tables")
    parser.add_argument("--out", help="write the result as parquet into this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:24s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.data:
        parser.error("--data is required")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
