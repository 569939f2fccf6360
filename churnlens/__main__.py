"""Run a job from the command line: ``python -m churnlens <job> <data_dir> [--show N]``.

Jobs are the (session, data folder) functions of ``churnlens.plans``; their
output is written under ``spark.checkpoint.dir`` by the job itself, and
``--show`` prints the first rows of the returned result.
"""

from __future__ import annotations

import argparse

from churnlens.plans import backtest, explain, io, mart, predict, retention, train

JOBS = {
    "load_raw_tables": io.load_raw_tables,
    "register_views": io.register_views,
    "stream_stage_orders": io.stream_stage_orders,
    "write_database_table": io.write_database_table,
    "build_order_metrics": mart.build_order_metrics,
    "build_customer_mart": mart.build_customer_mart,
    "build_customer_mart_by_person": mart.build_customer_mart_by_person,
    "train_churn_models": train.train_churn_models,
    "batch_predict": predict.batch_predict,
    "explain_customers": explain.explain_customers,
    "risk_report": predict.risk_report,
    "stats_summary": explain.stats_summary,
    "explain_chosen_customers": explain.explain_chosen_customers,
    "validate_raw_tables": io.validate_raw_tables,
    "stream_bad_review_alerts": io.stream_bad_review_alerts,
    "build_churn_snapshots": backtest.build_churn_snapshots,
    "backtest_churn_model": backtest.backtest_churn_model,
    "recommend_products": retention.recommend_products,
    "cohort_retention": retention.cohort_retention,
    "seller_scorecard": retention.seller_scorecard,
    "delivery_routes": retention.delivery_routes,
    "repurchase_curve": retention.repurchase_curve,
    "bundle_offers": retention.bundle_offers,
    "calibrate_churn_scores": train.calibrate_churn_scores,
    "feature_drift": backtest.feature_drift,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with the raw_*.parquet sources")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    from churnlens.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.show > 0:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
