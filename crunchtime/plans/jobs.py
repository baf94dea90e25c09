"""Named jobs over a folder of league tables.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a lazy DataFrame with the job's reported columns. Row-level jobs
report GAME_ID and EVENTNUM with their own output so their rows can be traced
back to the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crunchtime.config import CORRECTED_WEIGHTS, DEFAULT_CONFIG, ScoringConfig
from crunchtime.operators import aggregate as A
from crunchtime.operators import approx as AP
from crunchtime.operators import classify as CL
from crunchtime.operators import credit as CR
from crunchtime.operators import possession
from crunchtime.operators import situation as SI
from crunchtime.plans import report, scoring
from crunchtime.plans.scoring import ClutchScoring, as_double
from crunchtime.schema import PLAYS_COLUMN_NAMES
from crunchtime.sources import csv_files, exports
from crunchtime.sources.tables import read_games, read_plays, read_players
from crunchtime.sources.workspace import fresh_folder

KEY = ["GAME_ID", "EVENTNUM"]
EVENT_LOG_PLAYER = "Dariel Voskuilen"
SEASON_COLUMNS = list(scoring.SEASON_SCORE_COLUMNS)


def _scoring(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> ClutchScoring:
    return ClutchScoring(read_plays(spark, data_dir), cfg)


# Play situation -------------------------------------------------------------


def season_type(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_plays(spark, data_dir)
    return SI.with_season_type(plays).select(*KEY, "WEEK_OF_SEASON", "SEASON_TYPE")


def late_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.late_periods(read_plays(spark, data_dir)).select(*KEY, "PERIOD")


def clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_plays(spark, data_dir)
    return SI.with_clock_seconds(plays).select(*KEY, "PCTIMESTRING", "SECONDS_REMAINING")


def parse_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.with_parsed_margin(read_plays(spark, data_dir)).select(*KEY, "SCOREMARGIN")


def forward_fill_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.forward_fill_margin(read_plays(spark, data_dir)).select(*KEY, "SCOREMARGIN")


def play_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side has the ball after every play."""
    return possession.play_possession(read_plays(spark, data_dir))


def close_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.close_game(read_plays(spark, data_dir)).select(*KEY, "SCOREMARGIN")


def final_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.final_minutes(read_plays(spark, data_dir)).select(*KEY, "SECONDS_REMAINING")


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_plays(spark, data_dir)
    return SI.normalize_descriptions(plays).select(*KEY, "HOMEDESCRIPTION", "VISITORDESCRIPTION")


def late_play_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.with_late_flag(read_plays(spark, data_dir)).select(*KEY, "SECONDS_REMAINING", "IS_LATE")


def clutch_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    clutch = _scoring(spark, data_dir).clutch_plays()
    return clutch.select(*KEY, "PERIOD", "SEASON_TYPE", "SECONDS_REMAINING", "SCOREMARGIN")


def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.dedupe_plays(read_plays(spark, data_dir)).select(*PLAYS_COLUMN_NAMES)


# Keyword flags ----------------------------------------------------------------


def _flag(flag: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return CL.keyword_flags(read_plays(spark, data_dir), [flag]).select(*KEY, flag)

    job.__name__ = flag.lower()
    job.__doc__ = f"GAME_ID, EVENTNUM and {flag} for every play."
    return job


is_three_pointer = _flag("IS_THREE_POINTER")
is_two_pointer = _flag("IS_TWO_POINTER")
is_missed = _flag("IS_MISSED")
is_free_throw = _flag("IS_FREE_THROW")
is_rebound = _flag("IS_REBOUND")
is_turnover = _flag("IS_TURNOVER")
is_assist = _flag("IS_ASSIST")
is_steal = _flag("IS_STEAL")
is_block = _flag("IS_BLOCK")


# Labels -----------------------------------------------------------------------


def _label(rule: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        clutch = _scoring(spark, data_dir).clutch_plays()
        return CL.with_label(clutch, rule).select(*KEY, "LABEL")

    job.__name__ = f"label_{rule}"
    job.__doc__ = f"GAME_ID, EVENTNUM and the {rule.replace('_', ' ')} label (or null) of every clutch play."
    return job


label_assists = _label("assists")
label_steals = _label("steals")
label_blocks = _label("blocks")
label_turnovers = _label("turnovers")
label_rebounds = _label("rebounds")
label_three_pointers = _label("three_pointers")
label_two_pointers = _label("two_pointers")
label_free_throws = _label("free_throws")


def classify_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scoring(spark, data_dir).classified().select(*KEY, "EVENT_TYPES")


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = CL.explode_labels(_scoring(spark, data_dir).classified())
    return labels.select(*KEY, "SEASON_TYPE", "EVENT_TYPE")


# Weights and credit -------------------------------------------------------------


def weight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _scoring(spark, data_dir).labels()
    return as_double(labels.select(*KEY, "EVENT_TYPE", "eWPA"), "eWPA")


def attribute_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    attributed = CR.attribute_credit(_scoring(spark, data_dir).labels())
    slots = [f"PLAYER{n}_eWPA" for n in CR.SLOTS]
    return as_double(attributed.select(*KEY, "EVENT_TYPE", *slots), *slots)


def unpivot_players(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _scoring(spark, data_dir).slot_rows()
    columns = [*KEY, "SEASON_TYPE", "EVENT_TYPE", "SLOT", "PLAYER_ID", "PLAYER_NAME", "eWPA"]
    return as_double(rows.select(*columns), "eWPA")


def nonzero_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    credited = _scoring(spark, data_dir).credits()
    return as_double(credited.select("SEASON_TYPE", "PLAYER_ID", "PLAYER_NAME", "eWPA"), "eWPA")


# Totals -------------------------------------------------------------------------


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = A.season_totals(_scoring(spark, data_dir).credits())
    return as_double(totals, "Total_eWPA")


def importance_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _scoring(spark, data_dir).season_scores().select(*SEASON_COLUMNS)
    return as_double(scores, "Total_eWPA", "Adjusted_eWPA")


def clutch_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scoring job: season scores per player and season type."""
    return scoring.season_scores(read_plays(spark, data_dir))


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_double(_scoring(spark, data_dir).career_scores(), "Total_ClutchScore")


def named_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_double(A.named_players(_scoring(spark, data_dir).career_scores()), "Total_ClutchScore")


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.season_leaderboard(read_plays(spark, data_dir))


def career_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.career_leaderboard(read_plays(spark, data_dir))


def player_event_log(spark: SparkSession, data_dir: str, player_name: str = EVENT_LOG_PLAYER) -> DataFrame:
    return scoring.player_event_log(read_plays(spark, data_dir), player_name)


def season_scores_side_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season scores with the made-shot clutch tier judged by the shooting side."""
    cfg = DEFAULT_CONFIG.with_options(side_aware=True)
    return scoring.season_scores(read_plays(spark, data_dir), cfg)


def season_scores_corrected_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season scores with the clutch missed two-pointer weighed as listed."""
    cfg = DEFAULT_CONFIG.with_weights(CORRECTED_WEIGHTS)
    return scoring.season_scores(read_plays(spark, data_dir), cfg)


def season_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    credited = _scoring(spark, data_dir).credits()
    scores = A.season_year_totals(credited, read_games(spark, data_dir))
    columns = ["PLAYER_ID", "PLAYER_NAME", "SEASON", "SEASON_TYPE", "Total_eWPA", "Adjusted_eWPA"]
    return as_double(scores.select(*columns), "Total_eWPA", "Adjusted_eWPA")


def team_clutch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    credited = CR.with_slot_team(_scoring(spark, data_dir).credits())
    scores = A.team_totals(credited).select("TEAM_ID", "SEASON_TYPE", "Total_eWPA", "Adjusted_eWPA")
    return as_double(scores, "Total_eWPA", "Adjusted_eWPA")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = A.label_counts(_scoring(spark, data_dir).labels())
    return as_double(counts.select("SEASON_TYPE", "EVENT_TYPE", "N_LABELS", "Total_eWPA"), "Total_eWPA")


def player_label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    breakdown = A.player_label_breakdown(_scoring(spark, data_dir).credits())
    columns = ["PLAYER_ID", "PLAYER_NAME", "EVENT_TYPE", "N_CREDITS", "Total_eWPA"]
    return as_double(breakdown.select(*columns), "Total_eWPA")


def player_clutch_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season type: N_SLOT_ROWS, N_CREDITED, Total_eWPA and
    eWPA_PER_SLOT_ROW, the clutch credit per labelled slot row naming them."""
    counts = A.player_clutch_efficiency(_scoring(spark, data_dir).slot_rows())
    total = F.col("TOTAL").cast("double")
    return counts.select(
        *A.SEASON_KEY,
        "N_SLOT_ROWS",
        "N_CREDITED",
        total.alias("Total_eWPA"),
        (total / F.col("N_SLOT_ROWS")).alias("eWPA_PER_SLOT_ROW"),
    )


def clutch_plays_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    per_game = A.clutch_plays_per_game(_scoring(spark, data_dir).clutch_plays(), read_games(spark, data_dir))
    return per_game.select("GAME_ID", "N_CLUTCH_PLAYS", "MAX_SECONDS_REMAINING", "FINAL_MARGIN")


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_name_variants(read_plays(spark, data_dir)).select("PLAYER_ID", "N_NAMES", "NAMES")


def career_by_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _scoring(spark, data_dir).season_scores()
    careers = A.career_by_player_id(scores, read_players(spark, data_dir))
    return as_double(careers, "Total_ClutchScore")


# Approximate summaries ------------------------------------------------------------


def approx_distinct_credited_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_players(_scoring(spark, data_dir).credits())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_quantiles(_scoring(spark, data_dir).season_scores(), "Adjusted_eWPA")


def approx_top_credited_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.frequent_ids(_scoring(spark, data_dir).credits())


# Data quality ------------------------------------------------------------------------


def quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play failing a check, with all its columns and REASON."""
    return SI.quarantine_reasons(read_plays(spark, data_dir))


def validate_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every play failing a check, with its reason, into `out_dir` (a
    fresh folder under the shared checkpoint folder by default) and returns
    GAME_ID, EVENTNUM and REASON read back. The plays table is not touched."""
    out_dir = out_dir or fresh_folder(spark, "quarantine")
    faulty = quarantined_plays(spark, data_dir)
    exports.write_quarantine(faulty, out_dir)
    return exports.read_quarantine(spark, out_dir, faulty.schema).select(*KEY, "REASON")


# Exports ---------------------------------------------------------------------------------


def write_scores_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the season scores as header-less CSV into `out_dir`, replacing
    its contents, and returns the folder read back."""
    out_dir = out_dir or fresh_folder(spark, "season-scores-csv")
    csv_files.write_scores_csv(clutch_season_scores(spark, data_dir), out_dir)
    return csv_files.read_scores_csv(spark, out_dir)


def event_logs_by_player(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the labelled clutch slot rows of every named player, zero
    credits included, into `out_dir` split by PLAYER_ID, and returns them read
    back."""
    out_dir = out_dir or fresh_folder(spark, "event-logs")
    rows = _scoring(spark, data_dir).slot_rows().where(F.col("PLAYER_NAME").isNotNull())
    exports.write_event_logs(as_double(rows, "eWPA"), out_dir)
    return exports.read_event_logs(spark, out_dir)


def clutch_report(spark: SparkSession, data_dir: str, player_name: str = EVENT_LOG_PLAYER) -> DataFrame:
    """The command-line report (event log, top ten seasons, top hundred
    careers) as one long table."""
    return report.combined_report(read_plays(spark, data_dir), player_name)
