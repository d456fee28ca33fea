"""Ready-to-run jobs over a landing folder.

Each job takes a ``SparkSession`` and the folder holding the landed tables
(``export_files``, ``call_records``, ``dialer_vocabulary`` as Parquet) and
returns a lazy DataFrame. Reports read the enriched call table from the store
(see ``sources.store``), building it on first use.

To report on a period, some campaigns or some area codes only, pass
``open_folder(spark, folder).chosen(...)`` in place of the folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.vocabulary import Vocabulary, read_vocabulary
from callscope.operators import agents as A
from callscope.operators import approx as X
from callscope.operators import campaigns as C
from callscope.operators import consolidation as K
from callscope.operators import dedup as D
from callscope.operators import dialing as N
from callscope.operators import insights as I
from callscope.operators import model as M
from callscope.operators import quality as Q
from callscope.operators.filters import FILTER_COLUMNS, business_hours, filter_calls as _filter_calls
from callscope.operators.filters import filter_period, valid_dispositions as _valid_dispositions
from callscope.operators.labels import LABEL_COLUMNS, dated, label_definedness as _definedness, with_labels
from callscope.plans import pages as P
from callscope.sources import binding as B
from callscope.sources.csv_landing import csv_records, landed_files, landed_lines
from callscope.sources.manifest import export_manifest as _manifest, header_mapping
from callscope.sources.store import FORMAT_VERSION, STORE_FOLDER, TableStore, input_fingerprint, shared_folder
from callscope.streaming.aggregates import DAILY_CAMPAIGN_FIGURES
from callscope.streaming.ingest import CallIngest
from callscope.sources.tables import LandedExports, read_landed

CALLS_TABLE = "calls"
QUARANTINE_TABLE = "quarantined_lines"

# Default dashboard filters of the filtered-calls job.
FILTER_START = "2025-12-01"
FILTER_END = "2026-01-31"
FILTER_CAMPAIGN = "URA"
FILTER_DDDS = ("11", "21")

# Default period of the digest job.
SUMMARY_START = "2026-01-05"
SUMMARY_END = "2026-01-30"


@dataclass
class CallData:
    """A landing folder opened for reporting.

    Stored tables are immutable once committed (a rebuild writes a new
    version), so the stored DataFrame and the label's definedness are kept on
    this object and reused by every report of the same input.
    """

    spark: SparkSession
    folder: str
    landed: LandedExports
    vocab: Vocabulary
    fingerprint: str
    _calls: DataFrame | None = None
    _defined: bool | None = None

    def manifest(self, keep_layout: bool = False) -> DataFrame:
        return _manifest(self.landed.export_files, self.vocab, keep_layout)

    def bound(self) -> DataFrame:
        """Every landed line bound to the canonical columns; read anew each time."""
        return B.bind_landed(self.landed, self.vocab)

    def quarantine(self) -> DataFrame:
        """The stored over-long lines."""
        return TableStore(self.spark).materialize(B.quarantined(self.bound()), QUARANTINE_TABLE, self.fingerprint)

    def calls(self, refresh: bool = False) -> DataFrame:
        """The stored enriched call table, built on first use or on request."""
        if self._calls is not None and not refresh:
            return self._calls
        store = TableStore(self.spark)
        path = None if refresh else store.lookup(CALLS_TABLE, self.fingerprint)
        if path is None:
            path = store.write(B.calls_to_store(self.bound()), CALLS_TABLE, self.fingerprint, partition_by=("data_ligacao_data",))
        self._calls = store.read(path, B.CALLS_SCHEMA, list(B.CALL_COLUMNS))
        self._defined = None
        return self._calls

    def chosen(self, start=None, end=None, campaigns=(), ddds=()) -> CallData:
        """The calls of a period, of some campaigns and of some area codes; every report takes them in place of a folder.

        Whether the label is defined is decided on these calls alone. What is
        not given is not filtered; undated calls are left out.
        """
        choice = (self.fingerprint, str(start), str(end), sorted(campaigns), sorted(ddds))
        key = hashlib.sha256(repr(choice).encode()).hexdigest()
        return replace(self, fingerprint=key, _calls=_filter_calls(self.calls(), start, end, campaigns, ddds), _defined=None)

    def label_is_defined(self) -> bool:
        """Whether the positive label is defined over the dated stored calls."""
        if self._defined is None:
            row = _definedness(self.calls(), self.vocab).collect()[0]
            self._defined = bool(row["defined"])
        return self._defined

    def labelled(self) -> DataFrame:
        """Dated calls with their labels; every load column kept."""
        return with_labels(dated(self.calls()), self.vocab, defined=self.label_is_defined())


_OPENED: dict[tuple, CallData] = {}


def open_folder(spark: SparkSession, folder: str | CallData) -> CallData:
    """Open a landing folder; reuses the opened state while its files are unchanged."""
    if isinstance(folder, CallData):
        return folder
    folder = folder.rstrip("/")
    paths = [f"{folder}/{t}.parquet" for t in ("export_files", "call_records", "dialer_vocabulary")]
    fp = input_fingerprint(spark, paths)
    key = (spark, folder, fp)
    if key not in _OPENED:
        landed = read_landed(spark, folder)
        vocab = read_vocabulary(landed.vocabulary)
        _OPENED[key] = CallData(spark, folder, landed, vocab, fp)
    return _OPENED[key]


def _labelled(spark, folder) -> DataFrame:
    return open_folder(spark, folder).labelled()


# ---- ingest -------------------------------------------------------------------------------------

def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return open_folder(spark, folder).manifest()


def header_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    d = open_folder(spark, folder)
    return header_mapping(d.manifest(keep_layout=True), d.vocab)


def parse_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return open_folder(spark, folder).calls().select(*B.BOUND_COLUMNS)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The over-long lines that the load of the call table set aside."""
    return open_folder(spark, folder).quarantine()


def load_calls(spark: SparkSession, folder: str) -> DataFrame:
    return open_folder(spark, folder).calls()


def reload_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored call table even if an up-to-date copy exists."""
    return open_folder(spark, folder).calls(refresh=True)


def load_latest_exports(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    d = open_folder(spark, folder)
    return d.calls().join(F.broadcast(B.latest_files(d.manifest(), n).select("file_id")), "file_id", "left_semi").select(
        *B.CALL_COLUMNS)


def export_file_triage(spark: SparkSession, folder: str) -> DataFrame:
    d = open_folder(spark, folder)
    return B.file_triage(d.landed, d.vocab, B.lines_of(d.calls(), d.quarantine()))


def export_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    d = open_folder(spark, folder)
    return Q.export_arrival_lag(d.calls(), d.manifest())


# ---- labels and filters -------------------------------------------------------------------------

def label_calls(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).select(*LABEL_COLUMNS)


def label_definedness(spark: SparkSession, folder: str) -> DataFrame:
    d = open_folder(spark, folder)
    return _definedness(d.calls(), d.vocab)


def filter_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The calls of the default period, of the vocabulary's first campaign and of one more."""
    d = open_folder(spark, folder)
    campaigns = (*d.vocab.campaigns[:1], FILTER_CAMPAIGN)
    return _filter_calls(d.calls(), FILTER_START, FILTER_END, campaigns, FILTER_DDDS).select(*FILTER_COLUMNS)


def valid_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    return _valid_dispositions(_labelled(spark, folder)).select(
        "file_id", "line_no", "campanha", "ddd", "data_ligacao_data", "tabulacao")


def business_hour_calls(spark: SparkSession, folder: str) -> DataFrame:
    return business_hours(_labelled(spark, folder)).select(
        "file_id", "line_no", "campanha", "ddd", "data_ligacao_data", "hora_ligacao", "y")


def filter_domain(spark: SparkSession, folder: str) -> DataFrame:
    return I.filter_domain(open_folder(spark, folder).calls())


# ---- campaign page ------------------------------------------------------------------------------

def overview_kpis(spark, folder):
    return C.overview_kpis(_labelled(spark, folder))


def hourly_volume(spark, folder):
    return C.hourly_volume(_labelled(spark, folder))


def hourly_positive_rate(spark, folder):
    return C.hourly_positive_rate(_labelled(spark, folder))


def campaign_hour_rate(spark, folder):
    return C.campaign_hour_rate(_labelled(spark, folder))


def best_time_to_call_by_campaign(spark, folder):
    return C.best_time_to_call_by_campaign(_labelled(spark, folder))


def campaign_positive_rate(spark, folder):
    return C.campaign_positive_rate(_labelled(spark, folder))


def area_code_positive_rate(spark, folder):
    return C.area_code_positive_rate(_labelled(spark, folder))


def area_campaign_rate(spark, folder):
    return C.area_campaign_rate(_labelled(spark, folder))


def rate_heatmap(spark, folder):
    d = open_folder(spark, folder)
    return C.rate_heatmap(d.labelled(), sorted(d.vocab.campaigns))


def dispositions_by_campaign(spark, folder):
    return C.dispositions_by_campaign(_labelled(spark, folder))


def dispositions_by_area_code(spark, folder):
    return C.dispositions_by_area_code(_labelled(spark, folder))


def daily_volume(spark, folder):
    return C.daily_volume(_labelled(spark, folder))


def daily_positive_rate(spark, folder):
    return C.daily_positive_rate(_labelled(spark, folder))


def dialed_volume_by_area_code(spark, folder):
    return C.dialed_volume(_labelled(spark, folder), ("ddd",))


def dialed_volume_by_campaign_area_code(spark, folder):
    return C.dialed_volume(_labelled(spark, folder), ("campanha", "ddd"))


def follow_up_rate(spark, folder):
    return C.follow_up_rate(_labelled(spark, folder), ("ddd",))


def follow_up_rate_by_campaign(spark, folder):
    return C.follow_up_rate(_labelled(spark, folder), ("campanha", "ddd"))


def rank_follow_ups(spark, folder):
    return I.rank_follow_ups(C.follow_up_rate(_labelled(spark, folder), ("ddd",)))


def campaign_disposition_extremes(spark, folder):
    return C.campaign_disposition_extremes(_labelled(spark, folder))


def top_disposition_by_area_code(spark, folder):
    return C.top_disposition_by_area_code(_labelled(spark, folder))


def status_disposition_crosstab(spark, folder):
    return C.status_disposition_crosstab(_labelled(spark, folder))


def monthly_campaign_summary(spark, folder):
    return C.monthly_campaign_summary(_labelled(spark, folder))


def weekly_positive_rate(spark, folder):
    return C.weekly_positive_rate(_labelled(spark, folder))


def rolling_7day_positive_rate(spark, folder):
    return I.rolling_7day_positive_rate(_labelled(spark, folder))


def mailing_positive_rate(spark, folder):
    return C.mailing_positive_rate(_labelled(spark, folder))


def shift_positive_rate(spark, folder):
    return C.shift_positive_rate(_labelled(spark, folder))


def weekday_hour_volume(spark, folder):
    return C.weekday_hour_volume(_labelled(spark, folder))


def best_time_to_call(spark, folder):
    return C.best_time_to_call(_labelled(spark, folder))


def best_campaign(spark, folder):
    return C.best_campaign(_labelled(spark, folder))


def best_area_code(spark, folder):
    return C.best_area_code(_labelled(spark, folder))


def daily_rate_revisions(spark, folder):
    """How each day's figures changed as later files landed."""
    d = open_folder(spark, folder)
    return I.daily_rate_revisions(d.labelled(), d.manifest())


def daily_anomalies(spark, folder):
    return I.daily_anomalies(_labelled(spark, folder))


def daily_anomalies_by_campaign(spark, folder):
    return I.daily_anomalies_by_campaign(_labelled(spark, folder))


def anomaly_causes(spark, folder):
    """What moved the positive rate of each anomalous day."""
    return I.anomaly_causes(_labelled(spark, folder))


def period_summary(spark, folder, start=SUMMARY_START, end=SUMMARY_END):
    d = open_folder(spark, folder)
    period = filter_period(d.calls(), start, end)
    # The digest is made from a small summary, so the calls are read once.
    summary = C.call_summary(with_labels(period, d.vocab), ("campanha", "ddd", "data_ligacao_data"))
    return I.period_summary(summary.checkpoint(), start, end)


# ---- agent page ---------------------------------------------------------------------------------

def agent_scorecard(spark, folder):
    return A.agent_scorecard(_labelled(spark, folder))


def agent_campaign_scorecard(spark, folder):
    return A.agent_campaign_scorecard(_labelled(spark, folder))


def agent_daily_scorecard(spark, folder):
    return A.agent_daily_scorecard(_labelled(spark, folder))


def rank_agents_by_unclassified(spark, folder):
    return A.rank_agents_by_unclassified(A.agent_scorecard(_labelled(spark, folder)).checkpoint())


def rank_agents_by_volume(spark, folder):
    return A.rank_agents_by_volume(A.agent_scorecard(_labelled(spark, folder)).checkpoint())


def agent_page(spark, folder):
    return A.agent_page(A.agent_scorecard(_labelled(spark, folder)).checkpoint())


def agent_adjusted_rate(spark, folder):
    """Each agent's positive calls against the average for the same campaigns and hours."""
    return A.agent_adjusted_rate(_labelled(spark, folder))


def agent_login_variants(spark, folder):
    return A.agent_login_variants(_labelled(spark, folder))


def agent_shift_handover(spark, folder):
    """Calls that agents left unclassified, by day and shift."""
    d = open_folder(spark, folder)
    return K.agent_shift_handover(consolidated_calls(spark, d), d.vocab)


# ---- quality audits -----------------------------------------------------------------------------

def disposition_vocabulary_audit(spark, folder):
    d = open_folder(spark, folder)
    return Q.disposition_vocabulary_audit(d.labelled(), d.vocab)


def area_code_quality(spark, folder):
    return Q.area_code_quality(_labelled(spark, folder))


def folder_date_mismatch(spark, folder):
    d = open_folder(spark, folder)
    return Q.folder_date_mismatch(d.labelled(), d.vocab)


def repeat_dialed_numbers(spark, folder):
    return Q.repeat_dialed_numbers(_labelled(spark, folder))


def mailing_overlap(spark, folder):
    """How many phone numbers each two mailing lists share."""
    return Q.mailing_overlap(_labelled(spark, folder))


def callback_queue(spark, folder):
    """Numbers whose latest call ended in a positive follow-up, and when to call them back."""
    d = open_folder(spark, folder)
    calls = d.labelled()
    return Q.callback_queue(calls, d.vocab.campaigns, C.best_time_to_call_by_campaign(calls))


def follow_up_conversion(spark, folder):
    """How many promised follow-ups are called again and succeed."""
    return N.follow_up_conversion(_labelled(spark, folder))


def dial_plan(spark, folder, day=N.PLANNED_DAY):
    """Whom to dial on a day, and at what hour, learnt from the calls before it."""
    return N.dial_plan(_labelled(spark, folder), day)


def attempts_to_first_positive(spark, folder):
    return Q.attempts_to_first_positive(_labelled(spark, folder))


def deduplicated_calls(spark, folder):
    """Deduplicated call table, written to the store and read back."""
    d = open_folder(spark, folder)
    dedup = D.deduplicated_calls(d.calls(), d.manifest())
    return TableStore(spark).materialize(dedup, "deduplicated_calls", d.fingerprint)


def consolidated_calls(spark, folder):
    """All versions of each call merged into one record, written to the store and read back."""
    d = open_folder(spark, folder)
    merged = K.consolidated_calls(d.calls(), d.manifest())
    return TableStore(spark).materialize(merged, "consolidated_calls", d.fingerprint)


def duplicate_call_report(spark, folder):
    d = open_folder(spark, folder)
    return D.duplicate_call_report(d.calls(), d.manifest())


# ---- approximate reports ------------------------------------------------------------------------

def approx_distinct_numbers(spark, folder):
    return X.approx_distinct_numbers(_labelled(spark, folder))


def approx_agent_rate_quantiles(spark, folder):
    return X.approx_rate_quantiles(A.agent_scorecard(_labelled(spark, folder)))


def approx_top_dispositions(spark, folder):
    return X.approx_top_dispositions(_labelled(spark, folder))


# ---- outcome model ------------------------------------------------------------------------------

MODEL_NAME = "positive_outcome_model"
_MODEL_SCHEMA = "n_treino bigint, n_teste bigint, taxa_base_teste double, auc double"
_SCORE_COLUMNS = ("file_id", "line_no", "campanha", "data_ligacao_data", "y", "p_positiva")


def _stored_model(d: CallData, refresh: bool = False):
    from pyspark.ml import PipelineModel

    store = TableStore(d.spark)
    key = f"{d.fingerprint}:{M.MODEL_VERSION}"
    path = None if refresh else store.lookup(MODEL_NAME, key)
    if path is None:
        model = M.train(d.labelled())
        store.save_model(model, MODEL_NAME, key)
        return model
    return PipelineModel.load(path)


def positive_outcome_model(spark, folder, refresh: bool = False):
    """Train (and store) the outcome model, and evaluate it on later calls."""
    d = open_folder(spark, folder)
    if not d.label_is_defined():
        return spark.createDataFrame([], _MODEL_SCHEMA)
    model = _stored_model(d, refresh)
    return M.evaluate(model, d.labelled())


def call_outcome_scores(spark, folder):
    """Score every later call with the stored model's probability of a positive outcome."""
    d = open_folder(spark, folder)
    if not d.label_is_defined():
        return spark.createDataFrame([], "file_id bigint, line_no bigint, campanha string, "
                                         "data_ligacao_data date, y int, p_positiva double")
    model = _stored_model(d)
    _, test = M.split(d.labelled())
    return M.score(model, test).select(*_SCORE_COLUMNS)


# ---- pages --------------------------------------------------------------------------------------

def campaign_page(spark, folder):
    """The whole campaign page; without a choice of calls, over every dated one."""
    d = open_folder(spark, folder)
    return P.campaign_page(d.calls(), d.vocab, defined=d.label_is_defined())


def filtered_reports(spark, folder, start="2026-01-05", end="2026-01-30", campaigns=("Recadastro", "URA"),
                     ddds=("11", "21", "31")):
    """The reports of both pages for a chosen period, campaigns and area codes."""
    d = open_folder(spark, folder)
    return P.filtered_reports(d.calls(), d.vocab, start, end, campaigns, ddds)


def campaign_funnel(spark, folder):
    """Per campaign and day, how many calls reached each stage."""
    d = open_folder(spark, folder)
    return C.campaign_funnel(d.labelled(), spark.read.parquet(f"{d.folder}/stage_terms.parquet"))


def redial_yield(spark, folder):
    """How often each further dial of a number succeeds."""
    return Q.redial_yield(_labelled(spark, folder))


# ---- incremental and streaming loads ------------------------------------------------------------

def _folder_key(folder: str) -> str:
    return hashlib.sha256(f"{FORMAT_VERSION}|{folder}".encode()).hexdigest()[:24]


def incremental_store(spark: SparkSession, folder: str, aggregates=()) -> "CallIngest":
    """The exactly-once incremental store fed from one landing folder."""
    d = open_folder(spark, folder)
    root = f"{shared_folder(spark)}/{STORE_FOLDER}/incremental/{_folder_key(d.folder)}"
    return CallIngest(spark, root, d.vocab, tuple(aggregates))


def incremental_call_load(spark: SparkSession, folder: str, landed_until=None) -> DataFrame:
    """Load the files landed since the last run into the stored call table, and return it."""
    d = open_folder(spark, folder)
    ingest = incremental_store(spark, folder)
    ingest.run_once(d.landed.export_files, d.landed.call_records, landed_until)
    return ingest.table()


def csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the raw CSV exports, split into its fields."""
    return csv_records(spark.read.parquet(f"{folder}/raw_exports.parquet"), "raw_id")


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed exports and the new raw ones, and return the daily figures of every campaign.

    Files are loaded once, whichever run finds them. Only new raw files are
    parsed, and only their runs are read again to count the new calls. The
    figures are additive counts that each run brings up to date; whether the
    label is defined is decided over all calls when they are read.
    """
    d = open_folder(spark, folder)
    root = f"{shared_folder(spark)}/{STORE_FOLDER}/nightly/{_folder_key(d.folder)}"
    ingest = CallIngest(spark, root, d.vocab, (DAILY_CAMPAIGN_FIGURES,))
    ingest.run_once(d.landed.export_files, d.landed.call_records)
    raw = spark.read.parquet(f"{d.folder}/raw_exports.parquet").withColumnRenamed("raw_id", "file_id")
    new = ingest.not_loaded(raw)
    ingest.run_once(landed_files(new), landed_lines(new))
    fresh = dated(ingest.calls_of(raw.select("file_id"))).groupBy("campanha", "data_ligacao_data").agg(
        F.count(F.lit(1)).alias("n_novas"))
    return ingest.result(DAILY_CAMPAIGN_FIGURES).join(fresh, ["campanha", "data_ligacao_data"], "left").select(
        "campanha", "data_ligacao_data", "n_calls", F.coalesce("n_novas", F.lit(0)).alias("n_novas"), "n_positivas",
        "n_follow_up", "n_nao_classificadas", "taxa_positiva")


def agent_hourly_scorecard(spark, folder):
    return A.agent_hourly_scorecard(_labelled(spark, folder))


def mailing_exhaustion(spark, folder):
    return Q.mailing_exhaustion(_labelled(spark, folder))
