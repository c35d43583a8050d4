"""Jobs over a folder of delivered tables: ``job(spark, tables_dir) -> DataFrame``.

Each function reads the tables it needs from ``tables_dir`` (``<name>.parquet``) and
returns a DataFrame. Reports read the linked panel, which the first of them stores under the
checkpoint folder. Jobs that fit, train or persist something do so when they are called; what they
return is computed when the caller writes or collects it.
"""

from __future__ import annotations

import dataclasses
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.enrich.county import apply_county_answers as _apply_answers
from cohortlens.enrich.county import county_prompts as _county_prompts
from cohortlens.model import features as FT
from cohortlens.model.artifacts import artifact_summary, load_artifacts, save_artifacts
from cohortlens.model.training import TrainConfig, TrainedModel
from cohortlens.operators.linkage import directory_ratio_long as _directory_ratio_long
from cohortlens.plans import audits as A
from cohortlens.plans import comparisons as C
from cohortlens.plans import predictions as PR
from cohortlens.plans import scenarios as SC
from cohortlens.plans import reports as R
from cohortlens.plans.modeling import ModelWorkflow, error_metrics, write_predictions
from cohortlens.plans.panel import panel_from_tables, type_panel, write_raw_files_panel
from cohortlens.plans.panel_store import source_signature, stored_panel
from cohortlens.plans.results import current_result_rows as _current_rows
from cohortlens.plans.results import current_readiness
from cohortlens.plans.results import drop_repeated_rows as _drop_repeated
from cohortlens.session import checkpoint_root
from cohortlens.sources.tables import Tables
from cohortlens.sources.text_files import parse_result_lines
from cohortlens.sources.text_files import result_file_conformance as _conformance


log = logging.getLogger(__name__)


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linked panel, stored once per source version (see ``panel_store``)."""
    return stored_panel(spark, tables_dir)


# --- linked panel -----------------------------------------------------------------------


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result row linked to its directory listing and same-year crime rows."""
    return panel_from_tables(spark, tables_dir)


def raw_files_to_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linked panel straight from raw result files, with one kind of area per school.

    The panel (by year) and a report of the files left out go to a new folder under the checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    folder = f"{checkpoint_root(spark).rstrip('/')}/raw-files-panel-{uuid.uuid4().hex[:12]}"
    panel, skipped = write_raw_files_panel(t.assessment_lines, t.school_directory, t.area_crime, t.area_aliases, folder)
    log.info("%s: %d files left out", folder, skipped.count())
    return panel


# --- headline and detail correlation reports -------------------------------------------


def yearly_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the 8 x 8 Pearson matrix of crime and education measures (headline rows)."""
    return R.yearly_corr_matrix(_panel(spark, tables_dir))


def key_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the five headline correlations with label and sign."""
    return R.key_correlations(_panel(spark, tables_dir))


def correlation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five headline correlations, one row per year and a column per pair."""
    return R.correlation_trend(_panel(spark, tables_dir))


def span_subject_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime against education per subject and grade span, municipal schools."""
    return R.span_subject_corr(_panel(spark, tables_dir))


def span_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 x 8 matrix per grade span, municipal schools."""
    return R.span_corr_matrix(_panel(spark, tables_dir))


def span_subject_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime impact on education per grade span and subject, municipal schools."""
    return R.span_subject_impact(_panel(spark, tables_dir))


def area_span_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 x 8 matrix per area type and grade span."""
    return R.area_span_corr_matrix(_panel(spark, tables_dir))


def area_span_subject_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime impact per area type, grade span and subject."""
    return R.area_span_subject_impact(_panel(spark, tables_dir))


def subject_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled education-versus-crime correlations across subjects."""
    return R.subject_comparison(_panel(spark, tables_dir))


def level_vs_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean crime level beside its impact, per area type and grade span."""
    return R.level_vs_impact(_panel(spark, tables_dir))


def top_entity_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 names per area type and crime, with impact per grade span."""
    return R.top_entity_impact(_panel(spark, tables_dir))


def crime_change_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether college readiness falls where crime rises, from year to year in the same schools."""
    return R.crime_change_correlations(_panel(spark, tables_dir))


# --- cohort and area-class reports -------------------------------------------------------


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 safest and 10 most dangerous names per area type."""
    m = R.cohort_members(_panel(spark, tables_dir))
    return m.select("area_type", "cohort", "rank", "name", "score", "n_rows")


def cohort_members_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 safest and 10 most dangerous names per result year and area type."""
    m = R.cohort_members(_panel(spark, tables_dir), by=["year"])
    return m.select("year", "area_type", "cohort", "rank", "name", "score", "n_rows")


def cohort_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form crime means of each cohort member."""
    return R.cohort_profile(R.cohort_members(_panel(spark, tables_dir)))


def _cohort_report(fn, spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = _panel(spark, tables_dir)
    return fn(R.totals_rows(panel), R.cohort_members(panel))


def cohort_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education means per cohort over member rows."""
    return _cohort_report(R.cohort_outcomes, spark, tables_dir)


def cohort_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime impact per cohort and grade span."""
    return _cohort_report(R.cohort_impact, spark, tables_dir)


def cohort_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed correlations per grade span, the two cohorts side by side."""
    return _cohort_report(R.cohort_contrast, spark, tables_dir)


def cohort_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 x 8 matrix per area type and cohort."""
    return _cohort_report(R.cohort_corr_matrix, spark, tables_dir)


def area_class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties against cities on the mean of each measure."""
    return R.area_class_means(_panel(spark, tables_dir))


def area_class_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime impact per grade span, counties and cities side by side."""
    return R.area_class_impact(_panel(spark, tables_dir))


# --- raw files, audits and cleaning --------------------------------------------------------


def ingest_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tab-separated result lines parsed against each file's own header."""
    return parse_result_lines(Tables(spark, tables_dir).assessment_lines)


def result_file_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw result files lacking a column the analyses need, with the missing names."""
    return _conformance(Tables(spark, tables_dir).assessment_lines)


def typed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linked panel with the model's numeric inputs as doubles."""
    return type_panel(_panel(spark, tables_dir))


def municipality_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, trimmed-Municipality rows against exact, complete Municipality rows."""
    return A.municipality_count_audit(type_panel(_panel(spark, tables_dir)))


def area_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct area types per year of the linked panel, nulls included."""
    return A.area_type_values(_panel(spark, tables_dir))


def school_area_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools per year classed by how many crime areas their city matches."""
    t = Tables(spark, tables_dir)
    return A.school_area_match_audit(t.assessments, t.school_directory, t.area_crime, t.area_aliases)


def directory_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows per year classed by how many directory listings share their name."""
    t = Tables(spark, tables_dir)
    return A.directory_name_audit(t.assessments, t.school_directory)


def suggest_directory_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each school name without a listing, the closest listed name within two edits."""
    t = Tables(spark, tables_dir)
    return A.suggest_directory_names(t.assessments, t.school_directory)


def drop_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows that occur exactly once."""
    return _drop_repeated(Tables(spark, tables_dir).assessments)


def current_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received version of each delivered result line."""
    return _current_rows(Tables(spark, tables_dir).assessments)


def measure_parsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw measure text under the three number rules."""
    return A.measure_parsers(Tables(spark, tables_dir).assessments)


def crime_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime counts typed as numbers, with copies collapsed."""
    return A.crime_typed(Tables(spark, tables_dir).area_crime)


def directory_ratio_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory ratios unpivoted to one row per listing and season."""
    return _directory_ratio_long(Tables(spark, tables_dir).school_directory)


def panel_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and measure, how many raw values each number rule can read."""
    return A.panel_quality_report(Tables(spark, tables_dir).assessments)


def area_types_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crime area types with the years and rows carrying each."""
    return A.area_types_all_years(Tables(spark, tables_dir).area_crime)


# --- features, model training and scoring -------------------------------------------------

_TRAINED: dict = {}


_WORKFLOWS: dict = {}


def _workflow(spark: SparkSession, tables_dir: str) -> ModelWorkflow:
    """One workflow (fitted encoders, scaler) per stored panel version in this process."""
    panel = _panel(spark, tables_dir)
    key = (id(spark), source_signature(spark, tables_dir))
    if key not in _WORKFLOWS:
        _WORKFLOWS[key] = ModelWorkflow(spark, type_panel(panel))
    return _WORKFLOWS[key]


def trained_model(spark: SparkSession, tables_dir: str, cfg: TrainConfig | None = None) -> TrainedModel:
    """Train once per tables folder and configuration within this process.

    Optimiser state is saved under the checkpoint folder, keyed by the source version and
    the configuration, so a rerun after a lost driver resumes instead of starting over.
    By default gradients are computed in single precision, as is usual for such models.
    """
    cfg = cfg or TrainConfig(precision="float32")
    sig = source_signature(spark, tables_dir)
    key = (sig, repr(cfg))
    if key not in _TRAINED:
        if cfg.state_dir is None:
            tag = hashlib.sha1(repr(cfg).encode()).hexdigest()[:10]
            cfg = dataclasses.replace(cfg, state_dir=f"{checkpoint_root(spark).rstrip('/')}/training-state-{sig}-{tag}")
        _TRAINED[key] = _workflow(spark, tables_dir).train(cfg)
    return _TRAINED[key]


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-to-index vocabulary of the five categorical inputs, fitted on training years."""
    return _workflow(spark, tables_dir).vocabulary


def fit_imputer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value (training mean) of each numeric input."""
    return _workflow(spark, tables_dir).imputer


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """13-value feature vectors and labels of training and scoring rows."""
    return _workflow(spark, tables_dir).feature_rows


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One padded three-year sequence and label per school."""
    return _workflow(spark, tables_dir).sequences


def sequence_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools by number of training years present, with the padding they need."""
    return FT.sequence_coverage(_workflow(spark, tables_dir).sequences)


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score statistics per feature position and for the label."""
    return _workflow(spark, tables_dir).scaler


def train_sequence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trained LSTM parameters (names and shapes as the frozen weights table)."""
    return trained_model(spark, tables_dir).weights_frame(spark)


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised training loss every 100 epochs of the training run."""
    return trained_model(spark, tables_dir).history_frame(spark)


def score_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences scored with the frozen weights."""
    return _workflow(spark, tables_dir).score_sequences(Tables(spark, tables_dir).model_weights)


def predict_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-year predictions per school, grade and subgroup, with residuals."""
    return _workflow(spark, tables_dir).predict(Tables(spark, tables_dir).model_weights)


def scoring_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean residual, MAE and RMSE of the scoring-year predictions."""
    return error_metrics(predict_panel(spark, tables_dir))


def input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the scoring-year predictions with each input neutralised in turn."""
    return _workflow(spark, tables_dir).input_importance(Tables(spark, tables_dir).model_weights)


def save_model_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store vocabulary, imputer means, scaler, feature width, fit years and the frozen
    weights as one new artifact version under the checkpoint folder, reload it, and list
    what the reloaded set holds."""
    wf = _workflow(spark, tables_dir)
    root = f"{checkpoint_root(spark).rstrip('/')}/model-artifacts"
    save_artifacts(
        spark, root, wf.vocabulary, wf.imputer, wf.scaler, Tables(spark, tables_dir).model_weights,
        len(P.FEATURE_NAMES), wf.train_years,
    )
    return artifact_summary(load_artifacts(spark, root))


def retrain_and_predict(spark: SparkSession, tables_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train on the training years, save the model with its encoders, and predict the scoring year with the saved set.

    Each run adds a version under ``trained-models`` in the checkpoint folder: vocabulary, imputer means, scaler,
    feature width, fit years, weights and losses. The predictions are written beside it as CSV, and their count,
    MAE and RMSE are logged.
    """
    wf = _workflow(spark, tables_dir)
    trained = trained_model(spark, tables_dir, cfg)
    folder = save_artifacts(
        spark, f"{checkpoint_root(spark).rstrip('/')}/trained-models", wf.vocabulary, wf.imputer, wf.scaler,
        trained.weights_frame(spark), len(P.FEATURE_NAMES), wf.train_years, trained.history_frame(spark),
    )
    predictions = predict_with_saved(spark, tables_dir, folder)
    errors = write_predictions(predictions, f"{folder}/predictions")
    log.info("%s: %s", folder, ", ".join(f"{k} {v}" for k, v in errors.items()))
    return predictions


def predict_with_saved(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Scoring-year predictions of a trained set that ``retrain_and_predict`` saved in ``folder``."""
    root, version = folder.rsplit("/", 1)
    saved = load_artifacts(spark, root, version)
    return ModelWorkflow.from_artifacts(spark, type_panel(_panel(spark, tables_dir)), saved).predict(saved.weights)


# --- comparisons ----------------------------------------------------------------------------


def county_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School results of each county and year beside the county's own crime counts."""
    t = Tables(spark, tables_dir)
    return C.county_year_summary(current_readiness(t.assessments), t.school_directory, t.area_crime)


def model_vs_last_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grade: are the stored predictions better than last year's results?"""
    return C.model_vs_last_year(_current(spark, tables_dir), current_readiness(Tables(spark, tables_dir).assessments))


def subgroup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and subgroup: the gap to all students, and whether it goes with local crime."""
    return C.subgroup_gaps(_panel(spark, tables_dir))


def complete_school_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county of every school name, from the directory or else from the text generator."""
    t = Tables(spark, tables_dir)
    return C.complete_school_counties(t.assessments, t.school_directory, t.county_replies)


# --- stored predictions ---------------------------------------------------------------------


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.current_predictions(Tables(spark, tables_dir).prediction_log)


def current_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored prediction per school, grade and subgroup."""
    return _current(spark, tables_dir)


def filter_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current predictions filtered by code pattern, grades, subgroups and residual range."""
    return PR.filter_predictions(_current(spark, tables_dir))


def prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of up to 5,000 current predictions."""
    return PR.prediction_sample(_current(spark, tables_dir))


def prediction_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error summary per scoring run and over the current predictions."""
    return PR.prediction_error_metrics(Tables(spark, tables_dir).prediction_log)


def residual_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number bounds of the current residuals."""
    return PR.residual_bounds(_current(spark, tables_dir))


def _school_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = _panel(spark, tables_dir).where(F.col("year") == P.SCORE_YEAR)
    return PR.school_index(panel, Tables(spark, tables_dir).prediction_log)


def school_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted school codes of the scoring year with a display label."""
    return _school_index(spark, tables_dir)


def residual_rank_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 schools with the highest and lowest mean residual."""
    return PR.residual_rank_school(_current(spark, tables_dir), _school_index(spark, tables_dir))


def residual_rank_subgroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subgroups ranked by mean residual."""
    return PR.residual_rank_subgroup(_current(spark, tables_dir))


def residual_rank_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five grades with the highest mean residual."""
    return PR.residual_rank_by_column(_current(spark, tables_dir))


def prediction_filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct grades and subgroups of the current predictions."""
    return PR.prediction_filter_options(_current(spark, tables_dir))


# --- what-if scenarios ----------------------------------------------------------------------------


def _defaults(spark: SparkSession, tables_dir: str, wf: ModelWorkflow) -> DataFrame:
    year_rows = wf.typed_panel.where(F.col("year") == wf.score_year)
    return SC.scenario_defaults(Tables(spark, tables_dir).scenarios, year_rows, wf.vocabulary, wf.score_year)


def scenario_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each what-if request completed from its school's first scoring-year row or fallbacks."""
    return _defaults(spark, tables_dir, _workflow(spark, tables_dir))


def score_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen-model prediction of every completed what-if request beside the stored actual."""
    wf = _workflow(spark, tables_dir)
    t = Tables(spark, tables_dir)
    return SC.score_scenarios(
        spark, _defaults(spark, tables_dir, wf), wf.vocabulary, wf.scaler_stats, t.model_weights, t.prediction_log
    )


def scenario_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored actual of each request's school, grade and subgroup."""
    t = Tables(spark, tables_dir)
    return SC.scenario_actuals(t.scenarios, t.prediction_log)


# --- county enrichment ------------------------------------------------------------------------


def county_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chat request per distinct school name asking for its county."""
    return _county_prompts(Tables(spark, tables_dir).assessments)


def apply_county_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generator replies parsed as name:county, per request."""
    return _apply_answers(Tables(spark, tables_dir).county_replies)
