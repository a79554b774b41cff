"""System task: geometry of each student's latest canvas submission.

The canvas log holds one row per object per save.  Right-panel rows of a
student's latest submission are reduced to distinct object states, turned
into points in shifted canvas axes, grouped into location groups, and
summarised into 8 structural and 20 summary features.  The deflection
rubric scores the structural features; labels are joined last so that two
raters never duplicate a diagram's points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..llm.tables import saved
from ..operators import geometry as G
from ..operators.rubric import score_deflection
from ..session import checkpoint_root
from ..sources.tables import annotations as read_annotations
from ..sources.tables import canvas_events
from .labels import system_label_rows

USER, SUB = G.USER, G.SUB
KEYS = [USER, SUB]
#: Rows dealt by submission stay where they are for joins and groups on more columns;
#: partitions are small, as every object becomes up to three points with nine copies each.
STAY = {"spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def latest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct object states of latest submissions."""
    return G.latest_objects(canvas_events(spark, data_dir))


def saved_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest object states in the session's checkpoint folder.

    For jobs that read this reduced table several times: both sides of the
    near-pair join, the point summary and the list of submissions.
    """
    checkpoint_root(spark)
    return latest_objects(spark, data_dir).checkpoint(eager=True)


def latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of latest submissions, for jobs that read them once."""
    return G.object_points(latest_objects(spark, data_dir))


def saved_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.object_points(saved_objects(spark, data_dir))


def _groups(points: DataFrame) -> DataFrame:
    return G.site_location_groups(G.site_neighbourhoods(G.point_sites(points)))


def _keyed(objects: DataFrame) -> DataFrame:
    """Objects whose null submission id is replaced by a stand-in value.

    A null id is one submission of its account; with the stand-in, the
    per-submission results are plain equi-joins on (user, submission), so
    they stay partitioned as their aggregates left them instead of being
    shuffled again on null-safe join keys.  ``_restored`` turns it back.
    """
    return objects.withColumn(SUB, F.coalesce(F.col(SUB), F.lit(G.NULL_SUBMISSION)))


def _restored() -> Column:
    return F.nullif(F.col(SUB), F.lit(G.NULL_SUBMISSION)).alias(SUB)


def by_submission(objects: DataFrame) -> DataFrame:
    """Distinct object states, keyed as in ``_keyed``, with each submission in one partition.

    Every later step reads this one shuffle: the distinct needs all columns,
    so no step has a narrower copy of its own, and under ``STAY`` near sites
    are found without sending any site, or its copies in the cells around,
    over the network.
    """
    return _keyed(objects.select(*G.OBJECT_COLUMNS)).repartition(*KEYS).distinct()


def _results(rows: DataFrame) -> DataFrame:
    """Figures per submission, computed now, with null submission ids back in place."""
    return saved(rows.select(*[_restored() if c == SUB else c for c in rows.columns]), settings=STAY)


def _submissions(objects: DataFrame) -> DataFrame:
    return objects.select(*KEYS).distinct()


STRUCTURE_TYPES = {"has_htm": "int", "has_ht": "int", "n_htm": "long", "n_ht": "long",
                   "has_htm_ht_diff_pos": "int", "n_htm_ht_diff_pos": "long",
                   "n_ht_diff_pos": "long", "n_ht_diff_neg": "long"}


def _features(objects: DataFrame, summary: bool) -> DataFrame:
    """Per latest submission: the 8 structural features (zeros where a
    submission has no points), plus the 20 summary features if asked."""
    keyed = by_submission(objects)
    points = G.object_points(keyed)
    structure = G.group_structure(_groups(points))
    per_point = G.point_summary(points)
    s = _submissions(keyed).join(structure, KEYS, "left").join(per_point, KEYS, "left")
    cols = [F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in STRUCTURE_TYPES.items()]
    return _results(s.select(*KEYS, *(G.SUMMARY_FEATURES if summary else []), *cols))


def structural_features(objects: DataFrame) -> DataFrame:
    """The 8 structural features per latest submission, zeros where absent."""
    return _features(objects, summary=False)


def summary_features(points: DataFrame) -> DataFrame:
    """The 20 summary features per submission with points."""
    return G.point_summary(points).select(*KEYS, *G.SUMMARY_FEATURES)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unlabelled row of all 28 features per latest submission."""
    return _features(latest_objects(spark, data_dir), summary=True)


def deflection_verdicts(objects: DataFrame) -> DataFrame:
    s = structural_features(objects)
    return s.select(*KEYS, score_deflection().alias("verdict"))


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and rule verdict per latest submission and distinct label pair."""
    feats = feature_rows(spark, data_dir).withColumn("verdict", score_deflection())
    labels = (system_label_rows(read_annotations(spark, data_dir))
              .select(USER, "absorption_and_emission", "deflection").distinct())
    return feats.join(labels, USER, "inner")


# ---------------------------------------------------------------- queries

def canvas_latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's latest submission, its end time and right-panel row count."""
    rows = G.project_right_panel(canvas_events(spark, data_dir))
    return G.submission_ends(rows).select(USER, SUB, "end_time", "n_rows")


def canvas_right_panel_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct right-panel object states of latest submissions."""
    return latest_objects(spark, data_dir).select(*G.OBJECT_COLUMNS)


def canvas_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point table: arrow heads, arrow tails and molecules in shifted axes."""
    return latest_points(spark, data_dir).select(
        USER, SUB, "request_time", "object_id", "item", "x_axis", "y_axis")


def canvas_radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and ordered near pairs (self-pairs included) per submission."""
    points = G.object_points(by_submission(latest_objects(spark, data_dir)))
    return _results(G.site_neighbourhoods(G.point_sites(points)).groupBy(*KEYS).agg(
        F.sum("n_members").cast("long").alias("n_points"),
        F.sum(F.col("n_members") * F.col("n_neighbours")).cast("long").alias("n_pairs")))


def canvas_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location groups per submission and the size of the largest."""
    s = G.group_structure(_groups(G.object_points(by_submission(latest_objects(spark, data_dir)))))
    return _results(s.select(*KEYS, "n_points", "n_location_groups", "largest_group"))


def canvas_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-tail-correct-molecule groups and head-tail-only groups per submission."""
    s = structural_features(latest_objects(spark, data_dir))
    return s.select(*KEYS, "n_htm", "n_ht", "has_htm", "has_ht")


def canvas_deflection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up-pointing arrows whose head sits in a correct cluster, per submission."""
    s = structural_features(latest_objects(spark, data_dir))
    return s.select(*KEYS, "n_htm_ht_diff_pos", "has_htm_ht_diff_pos")


def canvas_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrows pointing up and down per latest submission."""
    return G.direction_counts(latest_objects(spark, data_dir))


def canvas_extent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each latest submission's points."""
    return G.extent_stats(latest_points(spark, data_dir)).select(
        *KEYS, "n", "n_item", "min_x", "max_x", "mean_x", "min_y", "max_y", "mean_y",
        "x_range", "y_range", "c_max", "c_mean")


def canvas_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per item kind and per object-name fragment."""
    return G.kind_counts(latest_points(spark, data_dir)).select(
        *KEYS, "n_head", "n_tail", "n_molecule", *G.NAME_PATTERNS)


def system_deflection_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflection rubric verdict per latest submission."""
    return deflection_verdicts(latest_objects(spark, data_dir))


def system_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 28 geometry features per latest submission, unlabelled."""
    return feature_rows(spark, data_dir)


def system_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features joined to the two human labels, one row per label pair."""
    return labelled_features(spark, data_dir)


def system_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflection rule against the human deflection label, accept positive."""
    rows = labelled_features(spark, data_dir).where(
        F.col("deflection").isNotNull() & (F.col("deflection") != "ignore"))
    pred, act = F.col("verdict"), F.col("deflection")
    agg = rows.agg(
        F.count("*").cast("long").alias("n"),
        F.count_if((pred == "accept") & (act == "accept")).cast("long").alias("tp"),
        F.count_if((pred == "accept") & (act == "reject")).cast("long").alias("fp"),
        F.count_if((pred == "reject") & (act == "accept")).cast("long").alias("fn"),
        F.count_if((pred == "reject") & (act == "reject")).cast("long").alias("tn"),
        F.count_if(pred == act).alias("agree"))
    ratio = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    return agg.select(
        "n", "tp", "fp", "fn", "tn",
        ratio(F.col("agree"), F.col("n")).alias("accuracy"),
        ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("ppv"))
