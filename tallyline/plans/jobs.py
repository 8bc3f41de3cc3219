"""Runnable jobs: one function per job, each taking a session and the folder holding the tables.

Every job reads the tables it needs (``<tables_dir>/<name>.parquet``) and returns a DataFrame. Jobs that
write (loads, exports, dead letters) write under a fresh folder inside the session's shared checkpoint
folder and return what they wrote, read back. Jobs with a filter-set parameter use the dashboard default
(no restriction) unless given one; callers pass their own through the operator functions.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import contracts as C
from ..operators import currencies as CU
from ..operators import dashboard as D
from ..operators import dedupe as DD
from ..operators import feed_audit as A
from ..operators import graph as G
from ..operators import history_features as HF
from ..operators import models as M
from ..operators import normalize as N
from ..operators import patterns as PT
from ..operators import privacy as PV
from ..operators import projections as P
from ..operators import reconcile as RC
from ..operators import reports as R
from ..operators import sketches as K
from ..operators import statements as ST
from ..operators import status_history as H
from ..operators import tracing as TR
from ..operators.filters import NO_FILTER, FilterSet, filter_events
from ..session import ensure_utc, fresh_workspace
from ..sinks import writers as W
from ..sources import tables as T
from ..sources.feeds import BILLS, CARDS, FEEDS, TRANSFERS, read_feed_table
from . import ingest as I
from . import repair as FX
from . import replay as RE
from . import reporting as RP


def feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three landed feeds, keyed by source system; a missing feed or column fails here."""
    ensure_utc(spark)
    return {spec.source_system: read_feed_table(spark, tables_dir, spec) for spec in FEEDS}


def judged_feeds(spark: SparkSession, tables_dir: str, keep_record: bool = False) -> DataFrame:
    """Every feed row normalised and judged, ready to be split by its codes in the same pass.

    Catalyst would push the split condition below the projections and inline every parsing step into it. It
    doesn't push conditions on what ``inline`` returns, so the judged row passes through that.
    """
    judged = N.normalize_all(feeds(spark, tables_dir), keep_record=keep_record)
    return judged.select(F.inline(F.array(F.struct(*judged.columns))))


def valid_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid feed row with the time at which it landed."""
    return judged_feeds(spark, tables_dir).where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.payment_events(spark, tables_dir)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.payment_records(spark, tables_dir)


# Normalisation and the feed contract ---------------------------------------------------------------------

def normalize_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.normalize_feed(read_feed_table(spark, tables_dir, CARDS), CARDS)


def normalize_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.normalize_feed(read_feed_table(spark, tables_dir, TRANSFERS), TRANSFERS)


def normalize_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.normalize_feed(read_feed_table(spark, tables_dir, BILLS), BILLS)


def unify_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.unify_feeds(feeds(spark, tables_dir))


def split_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.split_valid(judged_feeds(spark, tables_dir))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.split_rejects(judged_feeds(spark, tables_dir, keep_record=True))


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assign_event_ids(feeds(spark, tables_dir))


def parse_feed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parse_feed_timestamps(feeds(spark, tables_dir))


def parse_feed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parse_feed_amounts(feeds(spark, tables_dir))


def map_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.map_status(feeds(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_delivery_report(feeds(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.status_transitions(feeds(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_arrival_profile(feeds(spark, tables_dir))


def feed_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.feed_quality_daily(feeds(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reject_reason_summary(feeds(spark, tables_dir))


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.run_stats(feeds(spark, tables_dir))


# Contract records -----------------------------------------------------------------------------------------

def validate_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_v1(records(spark, tables_dir))


def validate_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_v2(records(spark, tables_dir))


def validate_contract_version(spark: SparkSession, tables_dir: str, version: int = S.LATEST_VERSION) -> DataFrame:
    C.check_version(version)
    return C.validate_contract_version(records(spark, tables_dir), version)


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.apply_defaults(records(spark, tables_dir))


def migrate_v1_to_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.migrate_v1_to_v2(records(spark, tables_dir))


def ensure_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ensure_latest_version(records(spark, tables_dir))


def ingest_contract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = I.IngestPaths.under(fresh_workspace(spark, "ingest_contract_records"), "contract_records_loaded")
    return I.ingest_contract_records(spark, records(spark, tables_dir), paths)


# Warehouse reports ----------------------------------------------------------------------------------------

def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_volume(events(spark, tables_dir))


def failure_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.failure_rate_by_source(events(spark, tables_dir))


def failure_rate_daily_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.failure_rate_daily_by_source(events(spark, tables_dir))


def top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_counterparties(events(spark, tables_dir))


def counterparty_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.counterparty_activity(events(spark, tables_dir))


def currency_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.currency_breakdown(events(spark, tables_dir))


def cross_product_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cross_product_customers(events(spark, tables_dir))


def avg_amount_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_amount_by_type(events(spark, tables_dir))


def volume_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.volume_by_method(events(spark, tables_dir))


def mcc_spend_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.mcc_spend_breakdown(events(spark, tables_dir))


def transfer_pair_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.transfer_pair_volume(events(spark, tables_dir))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_360(events(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_cohorts(events(spark, tables_dir))


def merchant_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.merchant_weekly_trend(events(spark, tables_dir))


def report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.report_batch(spark, events(spark, tables_dir), fresh_workspace(spark, "report_batch"))


# Dashboard ------------------------------------------------------------------------------------------------

def events_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.events_view(events(spark, tables_dir))


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.facet_values(events(spark, tables_dir))


def filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.filter_bounds(events(spark, tables_dir))


def filter_events_job(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return filter_events(events(spark, tables_dir), fs)


def filter_coverage(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.filter_coverage(events(spark, tables_dir), fs)


def kpi_summary(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.kpi_summary(events(spark, tables_dir), fs)


def volume_by_type(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.volume_by_type(events(spark, tables_dir), fs)


def daily_counts(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.daily_counts(events(spark, tables_dir), fs)


def status_distribution(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.status_distribution(events(spark, tables_dir), fs)


def failure_rate_filtered(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.failure_rate_filtered(events(spark, tables_dir), fs)


def top_cross_product_customers(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.cross_product_filtered(events(spark, tables_dir), fs)


def preview_events(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return D.preview_events(events(spark, tables_dir), fs)


def kpi_by_saved_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.kpi_by_saved_filter(spark, events(spark, tables_dir), T.saved_filters(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    return RP.dashboard_refresh(spark, events(spark, tables_dir), fs, fresh_workspace(spark, "dashboard_refresh"))


def adhoc_sql(spark: SparkSession, tables_dir: str, sql_text: str | None = None) -> DataFrame:
    return RP.adhoc_sql(spark, events(spark, tables_dir), sql_text)


# Projections and sinks ------------------------------------------------------------------------------------

def flatten_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flatten_metadata(events(spark, tables_dir))


def serialize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.serialize_events(events(spark, tables_dir))


def sink_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = N.split_valid(judged_feeds(spark, tables_dir))
    path = fresh_workspace(spark, "sink_table")
    name = "warehouse_" + path.rsplit("/", 1)[-1]
    if W.sink_table(valid, name, f"{path}/table"):
        return spark.table(name).select(*S.CANONICAL_COLUMNS)
    return spark.createDataFrame([], S.CANONICAL_SCHEMA)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.sink_parquet(events(spark, tables_dir), f"{fresh_workspace(spark, 'sink_parquet')}/export")


def export_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.export_by_date(events(spark, tables_dir), f"{fresh_workspace(spark, 'export_by_date')}/export")


def sink_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejects = N.split_rejects(judged_feeds(spark, tables_dir, keep_record=True))
    return W.sink_dead_letter(rejects, f"{fresh_workspace(spark, 'sink_dead_letter')}/dead_letters")


def sink_filtered_csv(spark: SparkSession, tables_dir: str, fs: FilterSet = NO_FILTER) -> DataFrame:
    filtered = filter_events(events(spark, tables_dir), fs)
    return W.sink_filtered_csv(filtered, f"{fresh_workspace(spark, 'sink_filtered_csv')}/export")


def sink_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    workspace = fresh_workspace(spark, "sink_run_report")
    stats = I.run_stats(feeds(spark, tables_dir)).first()
    RP.report_batch(spark, events(spark, tables_dir), f"{workspace}/reports")
    return W.sink_run_report(spark, stats["valid"], stats["errors"], stats["run_at"], R.NAMED_REPORTS.keys(),
                             f"{workspace}/run_report")


def sink_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.sink_schema_evolution(events(spark, tables_dir), f"{fresh_workspace(spark, 'schema_evolution')}/flat")


# End-to-end runs ------------------------------------------------------------------------------------------

def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = I.IngestPaths.under(fresh_workspace(spark, "ingest_feeds"))
    return I.ingest_feeds(spark, feeds(spark, tables_dir), paths)


def scheduled_daily_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    return RP.scheduled_daily_run(spark, feeds(spark, tables_dir), events(spark, tables_dir),
                                  fresh_workspace(spark, "scheduled_daily_run"), run_date)


# Keeping one row per source event -------------------------------------------------------------------------

def dedupe_reloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = DD.dedupe_reloads(events(spark, tables_dir))
    return W.sink_parquet(deduped, f"{fresh_workspace(spark, 'dedupe_reloads')}/table")


def upsert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    annotated = judged_feeds(spark, tables_dir)
    incoming = annotated.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")
    merged = DD.upsert_events(events(spark, tables_dir), incoming)
    return W.sink_parquet(merged, f"{fresh_workspace(spark, 'upsert_events')}/table")


def reconcile_feeds_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every valid source event of the feeds is in the warehouse, and loaded as last delivered."""
    annotated = judged_feeds(spark, tables_dir)
    valid = annotated.where(F.size("error_codes") == 0).select(*S.CANONICAL_COLUMNS, "landed_at")
    return RC.reconcile_feeds_to_warehouse(valid, events(spark, tables_dir))


# Sketches, graphs and models ------------------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_customers(events(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_amount_quantiles(events(spark, tables_dir))


def approx_top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_top_counterparties(events(spark, tables_dir))


def transfer_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.transfer_network_components(spark, events(spark, tables_dir))


def transfer_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.transfer_pagerank(spark, events(spark, tables_dir))


def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the warehouse, then score the valid events of the feeds."""
    model = M.train_failure_risk(events(spark, tables_dir))
    new_events = N.split_valid(judged_feeds(spark, tables_dir))
    return M.score_failure_risk(model, new_events)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.customer_segments(events(spark, tables_dir))


# Patterns in time -----------------------------------------------------------------------------------------

def customer_payment_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.customer_payment_bursts(events(spark, tables_dir))


def double_charge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.double_charge_candidates(events(spark, tables_dir))


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.failed_payment_recovery(events(spark, tables_dir))


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.daily_volume_anomalies(events(spark, tables_dir))


def transfer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.transfer_rings(events(spark, tables_dir))


def product_adoption_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_adoption_paths(events(spark, tables_dir))


def trace_funds(spark: SparkSession, tables_dir: str, suspects: Collection[str] = ("CUST-1000",)) -> DataFrame:
    return TR.trace_funds(events(spark, tables_dir), suspects, fresh_workspace(spark, "trace_funds"))


def customer_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.customer_statements(events(spark, tables_dir))


def payment_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HF.payment_history_features(events(spark, tables_dir))


def convert_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the warehouse with amounts in dollars, and beside it a report of the currencies without a rate."""
    path = fresh_workspace(spark, "convert_currencies")
    converted = W.sink_parquet(CU.convert_currencies(events(spark, tables_dir)), f"{path}/converted")
    W.sink_parquet(CU.currencies_without_rate(converted), f"{path}/without_rate")
    return converted


# Status over time -----------------------------------------------------------------------------------------

def event_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the periods in which each source event had each status, and read them back."""
    seen = H.observations(events(spark, tables_dir), valid_deliveries(spark, tables_dir))
    return W.sink_parquet(H.status_periods(seen), f"{fresh_workspace(spark, 'event_status_history')}/history")


def stuck_pending_payments(spark: SparkSession, tables_dir: str, reviewed_at: dt.datetime | None = None) -> DataFrame:
    """Pending payments to chase, as of ``reviewed_at`` or else of the last time that anything landed or was loaded."""
    if reviewed_at is None:
        times = [feed.agg(F.max("landed_at")) for feed in feeds(spark, tables_dir).values()]
        times.append(events(spark, tables_dir).agg(F.max("loaded_at")))
        reviewed_at = max((t for df in times if (t := df.first()[0]) is not None), default=dt.datetime(1970, 1, 1))
    return H.stuck_pending_payments(events(spark, tables_dir), valid_deliveries(spark, tables_dir), reviewed_at)


# Rules, repairs and shared copies -------------------------------------------------------------------------

def validate_declared_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_declared_rules(records(spark, tables_dir))


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter the feeds' rejected rows, then repair them and load those that pass."""
    path = fresh_workspace(spark, "replay_dead_letters")
    dead_letters = W.sink_dead_letter(N.split_rejects(judged_feeds(spark, tables_dir, keep_record=True)), f"{path}/dead_letters")
    return RE.replay_dead_letters(spark, dead_letters, "replayed_" + path.rsplit("/", 1)[-1], f"{path}/table", f"{path}/remaining")


def gated_ingest(spark: SparkSession, tables_dir: str, most_rejected: str = "0.2") -> DataFrame:
    """Load the feeds' deliveries, but hold back each one with too many bad rows."""
    path = fresh_workspace(spark, "gated_ingest")
    paths = I.IngestPaths.under(path, "gated_" + path.rsplit("/", 1)[-1])
    judged = N.normalize_all(feeds(spark, tables_dir), keep_record=True)
    return FX.gated_ingest(spark, judged, paths, f"{path}/quarantine", most_rejected)


def backfill_days(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 2, 10), last: dt.date = dt.date(2025, 2, 16)) -> DataFrame:
    """Store the warehouse by day, then replace the given days with what the feeds hold of them."""
    path = f"{fresh_workspace(spark, 'backfill_days')}/warehouse"
    W.export_by_date(events(spark, tables_dir).select(*S.CANONICAL_COLUMNS), path)
    return FX.backfill_days(spark, N.split_valid(judged_feeds(spark, tables_dir)), path, first, last)


def expire_customer_data(spark: SparkSession, tables_dir: str, after: dt.timedelta = dt.timedelta(days=60)) -> DataFrame:
    """Write the warehouse anew, without the identity of customers who made and got no payment for so long."""
    return W.sink_parquet(PV.expire_customers(events(spark, tables_dir), after), f"{fresh_workspace(spark, 'expire_customer_data')}/warehouse")


def publish_pseudonymized(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Publish the warehouse without personal identifiers. Without a secret of the caller's, one is drawn that nobody keeps, so
    the tokens of two runs don't match."""
    shared = PV.pseudonymized(events(spark, tables_dir), secret or secrets.token_hex(32))
    return W.sink_parquet(shared, f"{fresh_workspace(spark, 'publish_pseudonymized')}/shared")
