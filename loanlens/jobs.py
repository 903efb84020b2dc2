"""Named jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

Tables are read as `<folder>/<name>.parquet`. Every job reads whole tables; results are lazy
until the caller acts on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import measures, rules
from loanlens.operators import analytics, audit, checks, deliveries, early_warning, gold, models, outlook, payments, profiling, reports, silver, star
from loanlens.plans import daily, dashboard, expiry, incremental, ingest, layers, publish, removal
from loanlens.session import path_exists, read_table, scratch_dir
from loanlens.sources import landing
from loanlens.sources.schemas import AUDIT_SCHEMA
from loanlens.streaming import bronze as stream

AS_OF = rules.DEFAULT_AS_OF


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loans_raw")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.build_silver(_raw(spark, folder), AS_OF)


def _stg(spark: SparkSession, folder: str) -> DataFrame:
    return silver.accepted_loans(_silver(spark, folder))


def _star(spark: SparkSession, folder: str) -> DataFrame:
    return layers.build_star(_raw(spark, folder), AS_OF)


# --- Silver -----------------------------------------------------------------------------------

def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and ordered failure reasons per loan."""
    return silver.quality_verdicts(_silver(spark, folder))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """int_loans_cleaned: the 84 Silver columns per loan."""
    return _silver(spark, folder)


def accepted_loans_table(spark: SparkSession, folder: str) -> DataFrame:
    """stg_loans: Silver rows of loans that pass every rule."""
    return _stg(spark, folder)


def quarantine_rejected_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the accepted and the quarantined loans; returns the quarantined ones with their reasons."""
    tables = layers.write_loan_tables(spark, _raw(spark, folder), scratch_dir(spark, "quarantine"), AS_OF)
    return tables["stg_loans_rejected"].select(
        "loan_id", "_source_file", "_loaded_at", "dq_fail_reasons")


def loan_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).select("loan_id", "fico_avg", "risk_segment", "is_default",
                                         "int_rate_band", "revol_util_band", "income_band")


def loan_profile_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).select("loan_id", "emp_length_bucket", "us_region",
                                         "purpose_category")


def loan_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).select("loan_id", "issue_date", "earliest_cr_line_date",
                                         "vintage_year", "vintage_quarter", "credit_history_years",
                                         "loan_age_months")


def risk_segment_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate by risk segment over all accepted loans, before the star join."""
    g = _stg(spark, folder).groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("is_default").alias("_defaults"))
    return g.select("risk_segment", "loans",
                    measures.default_rate("_defaults", "loans").alias("default_rate"))


# --- Gold -------------------------------------------------------------------------------------

def fct_loans(spark: SparkSession, folder: str) -> DataFrame:
    return gold.fct_loans(_stg(spark, folder))


def loss_measures(spark: SparkSession, folder: str) -> DataFrame:
    return gold.loss_measures(_stg(spark, folder)).select(
        "loan_id", "expected_annual_interest", "net_loss_amount", "loss_given_default",
        "repayment_ratio")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_date(_stg(spark, folder), AS_OF)


def dim_borrower(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_borrower(_stg(spark, folder))


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_geography(_stg(spark, folder))


def dim_purpose(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_purpose(_stg(spark, folder))


def dim_loan_status(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_loan_status(_stg(spark, folder))


def dim_credit_profile(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_credit_profile(_stg(spark, folder))


def dim_loan_terms(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_loan_terms(_stg(spark, folder))


def dim_vintage(spark: SparkSession, folder: str) -> DataFrame:
    return gold.dim_vintage(_stg(spark, folder), AS_OF)


def _exported(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Exports a report as CSV in its own row order and returns what the file holds."""
    path = f"{scratch_dir(spark, 'export')}/{name}"
    reports.export_report(report, path)
    return spark.read.schema(report.schema).option("header", True).csv(path)


# --- Star and reports -------------------------------------------------------------------------

def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """One reportable row per accepted loan whose seven dimension keys are known."""
    return star.reportable_view(_star(spark, folder))


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.portfolio_kpis(_star(spark, folder))


def lifecycle_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lifecycle_waterfall(reports.portfolio_kpis(_star(spark, folder)))


def volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_by_year(_star(spark, folder))


def volume_by_quarter(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    return reports.volume_by_quarter(_star(spark, folder), year)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio by loan status, also exported as CSV."""
    return _exported(spark, reports.status_summary(_star(spark, folder)), "status_summary")


def risk_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_segment_profile(_star(spark, folder))


def segment_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_default_rates(_star(spark, folder))


def fico_histogram(spark: SparkSession, folder: str, width: int = 20) -> DataFrame:
    return reports.fico_histogram(_star(spark, folder), width)


def geographic_risk(spark: SparkSession, folder: str, min_loans: int = 100) -> DataFrame:
    """Risk by region and state, also exported as CSV."""
    return _exported(spark, reports.geographic_risk(_star(spark, folder), min_loans), "geographic_risk")


def vintage_era_profile(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    return reports.vintage_era_profile(_star(spark, folder), top)


def vintage_curve(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vintage_curve(_star(spark, folder))


def borrower_risk(spark: SparkSession, folder: str, min_loans: int = 100) -> DataFrame:
    """Risk by purpose and home ownership, also exported as CSV."""
    return _exported(spark, reports.borrower_risk(_star(spark, folder), min_loans), "borrower_risk")


def vintage_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the mart and returns it; raises ValueError if a default rate lies outside 0..1."""
    path = f"{scratch_dir(spark, 'mart')}/mart_vintage_performance"
    reports.vintage_performance_mart(_star(spark, folder)).write.parquet(path)
    mart = spark.read.parquet(path)
    if not checks.check_rate_bounds(mart).isEmpty():
        raise ValueError("the vintage mart has default rates outside 0..1")
    return mart


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_bounds(gold.fct_loans(_stg(spark, folder)), AS_OF)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    stg = _stg(spark, folder).select(
        "grade", "risk_segment", "us_region", "vintage_year",
        F.col("purpose").alias("purpose_name"), F.col("loan_status").alias("status_name"),
        "term_months")
    return reports.filter_options(stg)



def filtered_kpis_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.filtered_kpis_per_request(_star(spark, folder),
                                               read_table(spark, folder, "report_filters"))


def filtered_portfolio(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    return dashboard.filtered_portfolio(_star(spark, folder),
                                        read_table(spark, folder, "report_filters"), request_id)


def dashboard_render(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """All that one page of the dashboard shows for a saved filter (by default the first one requested)."""
    return dashboard.dashboard_render(_stg(spark, folder), read_table(spark, folder, "report_filters"),
                                      scratch_dir(spark, "dashboard"), request_id, AS_OF)


# --- Analytics --------------------------------------------------------------------------------

def approx_distinct_members_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_members_by_state(_raw(spark, folder))


def approx_fico_quantiles_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_fico_quantiles_by_grade(_star(spark, folder))


def approx_loan_amount_median_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_loan_amount_median_by_vintage(_star(spark, folder))


def woe_by_risk_segment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.woe_by_risk_segment(_star(spark, folder))


def expected_loss_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.expected_loss_by_grade(_star(spark, folder))


def state_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_concentration(_star(spark, folder))


def member_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.member_exposure(_stg(spark, folder))


def default_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.default_rate_rollup(_star(spark, folder))


def cumulative_defaults_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_defaults_by_vintage(_star(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.status_transitions(_raw(spark, folder))


def status_projection(spark: SparkSession, folder: str, steps: int = 12) -> DataFrame:
    """Status mix of the accepted portfolio rolled forward `steps` periods."""
    raw = _raw(spark, folder)
    latest = _stg(spark, folder).select(F.col("loan_status").alias("status"))
    return analytics.status_projection(latest, profiling.status_transitions(raw), steps)


# --- Profiles and quarantine ------------------------------------------------------------------

def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.exact_duplicate_records(_raw(spark, folder))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.field_fill_rates(_raw(spark, folder))


def redelivered_loans(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.redelivered_loans(_raw(spark, folder))


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quarantine_reason_counts(_silver(spark, folder))


def quarantine_rate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quarantine_rate_by_file(_silver(spark, folder))


# --- Checks -----------------------------------------------------------------------------------

def reconciliation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nothing if the cleaned loans are the accepted and the rejected ones, else the three counts."""
    path = scratch_dir(spark, "reconciliation")
    _silver(spark, folder).select("loan_id", "is_dq_passed").write.parquet(path)
    s = spark.read.parquet(path)
    return checks.check_reconciliation(s, silver.accepted_loans(s), silver.rejected_loans(s))


def fico_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_fico_range(_stg(spark, folder)).select("loan_id")


def table_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """The 35 build tests over a fresh build of the tables in `folder`."""
    built = publish.publish_layers(spark, _raw(spark, folder), scratch_dir(spark, "build"), AS_OF,
                                   fail_on_violation=False)
    return built.assertions


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the daily build into a new folder and returns its audit rows."""
    built = publish.publish_layers(spark, _raw(spark, folder), scratch_dir(spark, "build"), AS_OF)
    return built.audit.select("audit_id", "layer", "table_name", "rows_loaded", "rows_rejected",
                              "status", "started_at", "completed_at")


def expire_old_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes three builds of growing tables while a reader holds the first, cleaning up before and after it ends.

    Returns each build's fact rows and whether its files were there after each clean-up.
    """
    raw = _raw(spark, folder)
    first, last = raw.agg(F.min("_loaded_at"), F.max("_loaded_at")).first()
    keeper = expiry.BuildKeeper(spark, scratch_dir(spark, "builds"))
    at = F.col("_loaded_at")
    rows = [at == silver.timestamp_literal(first), at < silver.timestamp_literal(last), F.lit(True)]
    builds = [keeper.publish(raw.where(rows[0]), AS_OF)]
    with keeper.open() as reader:
        builds += [keeper.publish(raw.where(r), AS_OF) for r in rows[1:]]
        facts = [r.rows_loaded for b in builds for r in b.audit.where("table_name = 'FCT_LOANS'").collect()]
        keeper.expire()
        if reader.tables["fct_loans"].count() != facts[0]:
            raise RuntimeError("a build changed while it was read")
        while_read = [path_exists(spark, b.run_dir) for b in builds]
    keeper.expire()
    found = [(k + 1, facts[k], while_read[k], path_exists(spark, b.run_dir)) for k, b in enumerate(builds)]
    return spark.createDataFrame(found, "build int, fact_rows bigint, stored_while_read boolean, stored_at_end boolean")


def incremental_fact_refresh(spark: SparkSession, folder: str,
                             cutoff: dt.datetime = dt.datetime(2021, 4, 1)) -> DataFrame:
    """Builds the tables from rows loaded before `cutoff`, refreshes them with the rest and writes the dimensions."""
    raw, at = _raw(spark, folder), silver.timestamp_literal(cutoff)
    root = scratch_dir(spark, "refresh")
    tables = incremental.LoanTables(spark, f"{root}/loans")
    tables.refresh(raw.where(F.col("_loaded_at") < at), AS_OF)
    tables.refresh(raw.where(F.col("_loaded_at") >= at), AS_OF)
    layers.write_together(tables.dimensions(AS_OF), f"{root}/gold")
    return tables.fact(AS_OF).select("loan_id", "is_default")


def mart_changes_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the stored vintage mart up to date load by load; returns what each load changed in which vintage."""
    tables = incremental.LoanTables(spark, scratch_dir(spark, "vintage-mart"))
    return incremental.apply_loads(tables, _raw(spark, folder), AS_OF)


def withdraw_bad_file(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """Takes a landing file, by default the one loaded last, out of every layer; returns what that changed for its loans."""
    store, raw = removal.LoanStore(spark, scratch_dir(spark, "withdrawal")), _raw(spark, folder)
    if source_file is None:
        newest = raw.where("_source_file is not null").agg(F.max(F.struct("_loaded_at", "_source_file"))).first()[0]
        source_file = newest._source_file if newest else ""
    store.add(removal.BRONZE, raw)
    return store.withdraw_file(source_file, AS_OF)


def erase_borrowers(spark: SparkSession, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """Erases the borrowers in `requests` (member_id), by default those whose id ends in 00, from every layer; returns the rows per table."""
    store, raw = removal.LoanStore(spark, scratch_dir(spark, "erasure")), _raw(spark, folder)
    if requests is None:
        requests = raw.where(F.col("member_id").endswith("00")).select("member_id").distinct()
    store.add(removal.BRONZE, raw)
    store.add(removal.PAYMENTS, read_table(spark, folder, "loan_payments"))
    store.build(AS_OF)
    return store.erase_borrowers(requests, AS_OF)


# --- Deliveries and payment histories ---------------------------------------------------------

def loan_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the history of every loan's status and returns it."""
    path = f"{scratch_dir(spark, 'status-history')}/loan_status_history"
    deliveries.loan_status_history(_raw(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def grade_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Loans that changed grade or status between two deliveries, per pair of files."""
    return deliveries.grade_migration(_raw(spark, folder))


def quarantine_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Loans that ever failed a quality rule and were repaired by a later delivery."""
    return deliveries.quarantine_repairs(_raw(spark, folder), AS_OF)


def kpis_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs as they stood at each month end."""
    return deliveries.kpis_as_known(_raw(spark, folder), AS_OF)


def monthly_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How loans move between delinquency states from one month end to the next."""
    return payments.monthly_roll_rates(read_table(spark, folder, "loan_payments"), AS_OF)


def loan_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every loan's delinquency, payments and arrears at each month end, and returns them."""
    path = f"{scratch_dir(spark, 'month-panel')}/loan_month_panel"
    payments.loan_month_panel(read_table(spark, folder, "loan_payments"), AS_OF).write.parquet(path)
    return spark.read.parquet(path)


def prepayment_and_default_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How fast loans are paid off early or lost, by term and number of instalments."""
    return payments.prepayment_and_default_curves(_star(spark, folder), read_table(spark, folder, "loan_payments"), AS_OF)


def vintage_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative net loss per vintage quarter by months on book."""
    return payments.vintage_loss_curve(_star(spark, folder), read_table(spark, folder, "loan_payments"), AS_OF)


def vintage_realized_return(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly return that investors realized per vintage year."""
    return payments.vintage_realized_return(_star(spark, folder), read_table(spark, folder, "loan_payments"), AS_OF)


def early_warning_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's chance of becoming over 30 days late within three months; saves the model and how well it did."""
    work = scratch_dir(spark, "early-warning")
    history = read_table(spark, folder, "loan_payments")
    early_warning.loan_months(history).write.parquet(f"{work}/months")
    trained = early_warning.early_warning(spark.read.parquet(f"{work}/months"), history)
    trained.model.write().save(f"{work}/model")
    spark.createDataFrame([(trained.auc,)], "auc double").write.parquet(f"{work}/metrics")
    return trained.scores


# --- Outlook ----------------------------------------------------------------------------------

def cash_flow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Interest, principal and balance per future month, if every active loan pays as agreed."""
    return outlook.cash_flow_forecast(_star(spark, folder), AS_OF)


def loan_loss_provision(spark: SparkSession, folder: str) -> DataFrame:
    """Provision for expected losses per loan status, over the horizon of its IFRS 9 stage."""
    return outlook.loan_loss_provision(_star(spark, folder), read_table(spark, folder, "loan_payments"), AS_OF)


def portfolio_loss_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the portfolio is lost in bad times, when defaults come together."""
    loans = f"{scratch_dir(spark, 'loss-distribution')}/loans"
    _star(spark, folder).select("grade", "is_default", "net_loss_amount", "loan_amnt", "outstanding_principal").write.parquet(loans)
    return outlook.portfolio_loss_distribution(spark.read.parquet(loans))


# --- Bronze, landing and the ledger -----------------------------------------------------------

def _landing(spark: SparkSession, folder: str):
    listing = read_table(spark, folder, "landing_files")
    records = read_table(spark, folder, "landing_records")
    seen = landing.loaded_files(_raw(spark, folder))
    return listing, records, seen


LOADED_AT = dt.datetime(2021, 6, 15, 6, 0, 0)


def _ingest(spark: SparkSession, folder: str, loaded_at: dt.datetime, gated: bool) -> ingest.IngestResult:
    """A run into a new Bronze folder, with the files of `loans_raw` as already loaded."""
    listing, records, seen = _landing(spark, folder)
    target = scratch_dir(spark, "bronze")
    return ingest.run_ingest(spark, listing, records, f"{target}/rows", f"{target}/ledger", loaded_at, seen, gated)


def bronze_ingest(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Loads the listed CSV files not loaded before and returns the rows appended to Bronze."""
    return _appended(spark, folder, loaded_at, gated=False)


def _appended(spark: SparkSession, folder: str, loaded_at: dt.datetime, gated: bool) -> DataFrame:
    rows = _ingest(spark, folder, loaded_at, gated).rows
    return ingest.plan_new_rows(*_landing(spark, folder), loaded_at)[1].limit(0) if rows is None else rows


def sensor_triggered_ingest(spark: SparkSession, folder: str,
                            loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """As bronze_ingest, but nothing is loaded when any new file is not a CSV file."""
    return _appended(spark, folder, loaded_at, gated=True)


def daily_load_to_dashboard(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Loads the new files, rebuilds all layers and returns the headline KPIs before and after."""
    return daily.daily_load(spark, _raw(spark, folder), *_landing(spark, folder), scratch_dir(spark, "daily"), loaded_at, AS_OF)


def bronze_load_audit(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Loads the new CSV files and returns the audit rows that the run appended to the ledger."""
    listing, records, seen = _landing(spark, folder)
    target = scratch_dir(spark, "bronze")
    run = ingest.run_ingest(spark, listing, records, f"{target}/rows", f"{target}/ledger", loaded_at, seen, gated=False)
    return spark.createDataFrame([], AUDIT_SCHEMA) if run.audit is None else spark.read.parquet(f"{target}/ledger")


def malformed_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    listing, records, seen = _landing(spark, folder)
    csv = landing.new_files(listing, seen).where(landing.is_csv_name("path"))
    return landing.malformed_records(landing.data_records(records, csv))


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the landing folder, and whether it is loaded, pending or blocking."""
    listing, _, seen = _landing(spark, folder)
    return landing.landing_states(listing, seen)


def landing_format_gate(spark: SparkSession, folder: str) -> DataFrame:
    listing, _, seen = _landing(spark, folder)
    return landing.landing_format_gate(landing.new_files(listing, seen))


def new_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    listing, _, seen = _landing(spark, folder)
    return landing.new_files(listing, seen)


def load_history(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    return audit.load_history(read_table(spark, folder, "load_audit_log"), as_of)


def bronze_row_count(spark: SparkSession, folder: str, expected: int | None = None) -> DataFrame:
    return audit.bronze_row_count(_raw(spark, folder), expected)


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rows_per_file(_raw(spark, folder))


def load_delta(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    return audit.load_delta(_raw(spark, folder), loaded_at)


def ledger_vs_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ledger_vs_bronze(read_table(spark, folder, "load_audit_log"), _raw(spark, folder))


def out_of_order_loads(spark: SparkSession, folder: str) -> DataFrame:
    return audit.out_of_order_loads(_raw(spark, folder))


# --- Streams over Bronze ----------------------------------------------------------------------

def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the landing listing to its end, loading each new CSV file, and returns the rows appended to Bronze."""
    work = scratch_dir(spark, "landing-stream")
    _, records, loaded = _landing(spark, folder)
    listing = stream.table_stream(spark, f"{folder.rstrip('/')}/landing_files.parquet")
    stream.start_listing_ingest(spark, listing, records, loaded, f"{work}/bronze", f"{work}/ledger",
                                f"{work}/checkpoint").awaitTermination()
    return stream.read_stream_output(spark, f"{work}/bronze")


def latest_loan_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the current-state upsert stream over Bronze to the end and returns the state table."""
    work = scratch_dir(spark, "latest-state")
    source = stream.table_stream(spark, f"{folder.rstrip('/')}/loans_raw.parquet")
    q = stream.start_latest_state(spark, source, f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return stream.latest_state(spark, f"{work}/state")


def daily_load_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the daily load-volume stream over Bronze to the end and returns the per-day totals."""
    work = scratch_dir(spark, "daily-volume")
    source = stream.table_stream(spark, f"{folder.rstrip('/')}/loans_raw.parquet")
    q = stream.start_daily_load_volume(spark, source, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return stream.daily_load_volume(spark, f"{work}/out")


# --- Models -----------------------------------------------------------------------------------

def _model_input(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The accepted loans with the columns that the models read, written once."""
    _stg(spark, folder).select(*models.INPUT_FIELDS).write.parquet(f"{work}/loans")
    return spark.read.parquet(f"{work}/loans")


def default_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Trains the default classifier, saves it with its holdout AUC and log loss, returns every loan's score."""
    work = scratch_dir(spark, "default-model")
    trained = models.train_default_model(_model_input(spark, folder, work))
    trained.model.write().save(f"{work}/model")
    spark.createDataFrame([(trained.holdout_auc, trained.grade_only_auc, trained.holdout_log_loss)],
                          "holdout_auc double, grade_only_auc double, holdout_log_loss double").write.parquet(f"{work}/metrics")
    return trained.scores


def borrower_clusters(spark: SparkSession, folder: str) -> DataFrame:
    loans = _model_input(spark, folder, scratch_dir(spark, "borrower-clusters"))
    return models.cluster_borrowers(loans).assignments
