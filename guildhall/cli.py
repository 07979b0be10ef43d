"""Command-line interface. Each job function is a subcommand and its parameters are the options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame

from guildhall.analytics import baskets, customers, fulfilment, network, sales, sketches
from guildhall.functions.dates import utc_now
from guildhall.learning import (
    churn,
    demand,
    lead_time,
    matching,
    product_types,
    segments,
    suggestions,
)
from guildhall.plans import load, maintenance, nightly, report, scoring, streams, trials
from guildhall.quality import extracts, identity
from guildhall.quality import warehouse as audits
from guildhall.report import checks, delta, views
from guildhall.session import build_session
from guildhall.sources import databases, delimited, partner_feed, staging
from guildhall.storage.table import publish
from guildhall.warehouse import (
    dimensions,
    facts,
    keys,
    provenance,
    rejects,
    star,
    twins,
)

COMMAND_GROUPS = {
    "land": "bring the source systems' data in",
    "batch": "load the warehouse and keep the report",
    "stream": "do the same continuously, from arriving files",
    "maintain": "adopt, repair, compact, name and query stored tables",
    "try": "see what a delivery would do, without touching production",
    "check": "examine the extracts, the warehouse and the report",
    "analyse": "answer business questions",
    "learn": "train models and measure them",
    "score": "apply stored models",
}
JOBS: dict[str, list[Callable[..., Any]]] = {
    "land": [
        databases.extract_configured_databases,
        delimited.land_order_files,
        partner_feed.stage_partner_feed,
        staging.consolidate_sources,
    ],
    "batch": [
        nightly.run_nightly,
        load.load_warehouse,
        report.refresh_report,
        report.rebuild_report,
        report.reset_report,
        report.backfill_report,
        report.append_new_customers,
    ],
    "stream": [
        streams.stream_staging,
        streams.stream_catalogue_matches,
        streams.stream_customers,
        streams.stream_orders,
        streams.stream_report,
        streams.stream_income,
        streams.stream_spells,
    ],
    "maintain": [
        maintenance.adopt_warehouse,
        maintenance.repair_twins,
        maintenance.release_orders,
        maintenance.compact_table,
        maintenance.publish_catalog,
        maintenance.list_retired_folders,
        maintenance.run_sql,
    ],
    "try": [
        trials.warehouse_load,
        trials.warehouse_first_load,
        trials.warehouse_load_summary,
        trials.warehouse_load_restart,
        trials.release_held_back_orders,
        trials.customer_report_rebuild,
        dimensions.upsert_craftsman,
        dimensions.upsert_product,
        dimensions.upsert_customer,
        dimensions.customer_change_feed,
        keys.assign_surrogate_ids,
        facts.resolve_order_keys,
        facts.upsert_orders,
        twins.dimension_twin_repair,
    ],
    "check": [
        extracts.source_column_profile,
        extracts.source_reconciliation,
        extracts.source_orphan_orders,
        extracts.cross_source_duplicate_orders,
        keys.merge_key_conflicts,
        rejects.load_rejects,
        audits.warehouse_integrity_audit,
        audits.order_anomalies,
        audits.repeat_craftsman_orders,
        identity.customer_lookalike_pairs,
        identity.customer_identity_clusters,
        delta.changed_orders,
        checks.report_quarantine,
        report.pending_customers,
        report.stale_report_rows,
        report.reconcile_report,
    ],
    "analyse": [
        star.order_details,
        provenance.customer_address_history,
        provenance.customer_id_crosswalk,
        views.customer_lifetime_value,
        views.customer_month_metrics,
        views.customer_month_top_category,
        views.customer_top_craftsman,
        views.report_with_idle_months,
        sales.craftsman_report,
        sales.platform_income_rollup,
        sales.top_products_by_category_month,
        sales.craftsman_revenue_classes,
        sales.product_price_changes,
        fulfilment.lead_time_percentiles,
        fulfilment.open_order_backlog,
        fulfilment.overdue_open_orders,
        customers.customer_cohort_retention,
        customers.customer_rfm_scores,
        customers.customer_running_value,
        customers.category_mix_by_age,
        baskets.frequent_category_sets,
        network.similar_craftsmen,
        network.craftsman_network_rank,
        sketches.approx_active_customers,
        sketches.approx_order_quantiles,
        sketches.approx_hot_keys,
        sketches.approx_source_overlap,
    ],
    "learn": [
        lead_time.predict_lead_time,
        churn.predict_customer_churn,
        suggestions.recommend_craftsmen,
        segments.segment_customers,
        product_types.classify_product_type,
        demand.forecast_category_orders,
        matching.customer_match_probabilities,
    ],
    "score": [
        scoring.expected_completions,
        scoring.customer_outlook,
        scoring.doubtful_product_types,
    ],
}


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    if param_type is datetime:
        return {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "UTC; default: now",
        }
    # Dates are required so that a scheduled job never falls back to a fixed default date.
    if param_type is date:
        return {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
    if parameter.default is parameter.empty:
        return {"type": param_type, "required": True}
    return {
        "type": param_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def add_jobs(
    parser: argparse.ArgumentParser, jobs: Sequence[Callable[..., Any]]
) -> None:
    """Add a subcommand to ``parser`` for each job."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        command.set_defaults(job=job)
        signature = inspect.signature(job)
        for name, parameter in list(signature.parameters.items())[1:]:
            command.add_argument(
                f"--{name.replace('_', '-')}", **_build_option_kwargs(parameter)
            )
        if signature.return_annotation is DataFrame:
            command.add_argument(
                "--save-in", help="store the result here rather than show it"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "guildhall", description="Order warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for group, jobs in JOBS.items():
        add_jobs(subparsers.add_parser(group, help=COMMAND_GROUPS[group]), jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser(), argv)


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Show or save a DataFrame result; print any other result as JSON."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_in = options.pop("save_in", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("guildhall").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_in:
        publish(result, job.__name__, save_in)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(
            json.dumps(
                result, default=lambda v: asdict(v) if is_dataclass(v) else str(v)
            )
        )
