"""Spatial features of system-task diagrams.

A diagram is a set of objects on a canvas: arrows (a head and a tail) and
molecules.  Each object state becomes up to three points; points are
"near" when their Euclidean distance, rounded half-to-even to one decimal,
is below a radius.  A point's neighbour set is every near point of the
same submission, itself included, and points with identical neighbour
sets form a *location group* (this is not connected components: in a
chain A-B-C the three sets differ).

Scale notes:

* Points at identical coordinates always share a neighbour set, so the
  jobs first collapse them into weighted *sites* (``point_sites``) and
  find near sites instead of near points; a pile of objects stacked on one
  spot costs one row, not its square.  ``near_pairs`` and
  ``neighbour_sets`` keep the point-level form for checking.
* Near sites and near pairs come from an equi-join on (account,
  submission, grid cell) with the other side copied into the 3 x 3
  surrounding cells.  Cells are
  as wide as the radius, so every near pair is found exactly once, the
  work is bounded by local density rather than by submission size, and a
  submission with very many points spreads over many join keys.
* A point is identified by a 128-bit hash of its full identity (object
  state and item), and a neighbour set by a fingerprint of those hashes
  (its size and their XOR), so grouping points by neighbour set is an
  ordinary hash aggregation with no per-point lists.
* All per-group and per-submission figures are ordinary aggregations
  that combine map-side; no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import parse_client_time
from .latest import latest_submissions

# Canvas origin: shifted x is x - 385 and shifted y is 617 - y, so that y
# grows upward from the drawing's base line.
ORIGIN_X = 385.0
ORIGIN_Y = 617.0
# Points closer than this (after rounding to one decimal) are near.
RADIUS = 50.0

USER, SUB = "user_business_key", "submission_id"
COORDS = ["head_x", "head_y", "tail_x", "tail_y", "molecule_x", "molecule_y"]
OBJECT_COLUMNS = [USER, SUB, "request_time", "object_id", *COORDS]
ITEMS = ["head", "tail", "molecule"]
PREFIX = "body_result_extensions_"


def project_right_panel(events: DataFrame) -> DataFrame:
    """Right-panel canvas rows reduced to the object columns (duplicates kept)."""
    return events.where(F.col(PREFIX + "panel") == "right").select(
        F.col("body_actor_account_name").alias(USER),
        F.col(PREFIX + "submission_id").alias(SUB),
        "request_time",
        F.col(PREFIX + "object_id").alias("object_id"),
        *[F.col(PREFIX + c).alias(c) for c in COORDS])


def submission_ends(rows: DataFrame) -> DataFrame:
    """(user, submission, end_time, n_rows) of each user's latest submissions."""
    timed = rows.withColumn("__ts", parse_client_time("request_time"))
    return latest_submissions(timed, USER, SUB, "__ts")


def latest_object_states(rows: DataFrame) -> DataFrame:
    """Distinct object states of each user's latest submissions.

    ``rows`` are projected right-panel rows.  The latest submissions are
    found first (a map-side aggregate) and the rows are cut down to them
    before the distinct, so the distinct only shuffles rows that survive.
    """
    # with a stand-in for a null submission the join has plain keys, and the
    # distinct reuses its partitioning
    keyed = rows.select(*OBJECT_COLUMNS).withColumn(SUB, F.coalesce(F.col(SUB), F.lit(NULL_SUBMISSION)))
    chosen = submission_ends(rows).select(USER, F.coalesce(F.col(SUB), F.lit(NULL_SUBMISSION)).alias(SUB))
    states = keyed.join(chosen, [USER, SUB], "left_semi").distinct()
    return states.withColumn(SUB, F.nullif(F.col(SUB), F.lit(NULL_SUBMISSION))).select(*OBJECT_COLUMNS)


def latest_objects(events: DataFrame) -> DataFrame:
    """Distinct right-panel object states of each user's latest submissions."""
    return latest_object_states(project_right_panel(events))


def shift_x(c: Column) -> Column:
    return c - F.lit(ORIGIN_X)


def shift_y(c: Column) -> Column:
    return F.lit(ORIGIN_Y) - c


def _null_safe_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("\u0000"))


def object_points(objects: DataFrame) -> DataFrame:
    """One point per head, tail or molecule with a coordinate, in shifted axes.

    Besides ``item``, ``x_axis`` and ``y_axis`` each point carries its
    object's shifted head and tail heights, a 0/1 ``correct_molecule``
    flag (object name mentions carbon dioxide or methane) and two 64-bit
    hashes ``pid_a``/``pid_b`` that identify it within its submission.
    """
    identity = F.concat_ws("\u0001", *[_null_safe_text(F.col(c))
                                       for c in ["request_time", "object_id", *COORDS]])
    structs = [F.struct(F.lit(it).alias("item"),
                        shift_x(F.col(f"{it}_x")).alias("x_axis"),
                        shift_y(F.col(f"{it}_y")).alias("y_axis")) for it in ITEMS]
    pts = objects.select(
        USER, SUB, "request_time", "object_id",
        shift_y(F.col("head_y")).alias("obj_head_y"),
        shift_y(F.col("tail_y")).alias("obj_tail_y"),
        identity.alias("__identity"),
        F.inline(F.array(*structs)))
    pts = pts.where(F.col("x_axis").isNotNull() | F.col("y_axis").isNotNull())
    key = F.concat_ws("\u0001", F.col("__identity"), F.col("item"))
    return pts.select(
        USER, SUB, "request_time", "object_id", "item", "x_axis", "y_axis",
        "obj_head_y", "obj_tail_y",
        F.col("object_id").rlike("carbon_dioxide|methane").cast("int").alias("correct_molecule"),
        F.xxhash64(F.lit("a"), key).alias("pid_a"),
        F.xxhash64(F.lit("b"), key).alias("pid_b"))


def is_near(dx: Column, dy: Column, radius: float = RADIUS) -> Column:
    """Rounded (half-to-even, one decimal) distance strictly below ``radius``."""
    return F.bround(F.hypot(dx, dy), 1) < F.lit(radius)


# Stand-in for a null submission id inside join keys, so the join stays a
# plain equi-join (a null id is one submission of its account).
NULL_SUBMISSION = "\u0000"


def near_pairs(points: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Ordered near pairs (p, q), self-pairs included, within each submission.

    Returns the p point's columns, its cell key (``__sk``, ``cx``, ``cy``)
    and ``q_a``/``q_b``, q's identity.  The join key is (user,
    submission, cell); q is copied into the 3 x 3 cells around its own.  A
    point with a null axis gets a cell of its own (derived from its
    identity) and is near only itself.
    """
    cell = float(radius)
    located = F.col("x_axis").isNotNull() & F.col("y_axis").isNotNull()
    keyed = points.withColumns({
        "__sk": F.coalesce(F.col(SUB), F.lit(NULL_SUBMISSION)),
        "cx": F.when(located, F.floor(F.col("x_axis") / cell)).otherwise(F.col("pid_a")),
        "cy": F.when(located, F.floor(F.col("y_axis") / cell)).otherwise(F.col("pid_b")),
        "__located": located,
    })
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    home = F.array(F.struct(F.lit(0).alias("dx"), F.lit(0).alias("dy")))
    others = keyed.select(
        F.col(USER).alias("q_user"), F.col("__sk").alias("q_sk"),
        F.col("pid_a").alias("q_a"), F.col("pid_b").alias("q_b"),
        F.col("x_axis").alias("qx"), F.col("y_axis").alias("qy"),
        F.col("cx").alias("qcx"), F.col("cy").alias("qcy"),
        F.explode(F.when(F.col("__located"), offsets).otherwise(home)).alias("o"))
    others = others.select(
        "q_user", "q_sk", "q_a", "q_b", "qx", "qy",
        (F.col("qcx") + F.col("o.dx")).alias("q_cx"), (F.col("qcy") + F.col("o.dy")).alias("q_cy"))
    cond = ((F.col(USER) == F.col("q_user")) & (F.col("__sk") == F.col("q_sk"))
            & (F.col("cx") == F.col("q_cx")) & (F.col("cy") == F.col("q_cy")))
    same = (F.col("pid_a") == F.col("q_a")) & (F.col("pid_b") == F.col("q_b"))
    near = F.coalesce(is_near(F.col("x_axis") - F.col("qx"), F.col("y_axis") - F.col("qy"), radius),
                      F.lit(False))
    # Both sides grow with the data, so never broadcast: hash-partition both
    # on the cell key and build the per-partition hash table from the
    # un-copied side.
    joined = keyed.hint("shuffle_hash").join(others, cond, "inner").where(same | near)
    return joined.select(*points.columns, "__sk", "cx", "cy", "q_a", "q_b")


def neighbour_sets(pairs: DataFrame, exact: bool = False) -> DataFrame:
    """Each point with ``neighbours``, a key that is equal exactly when two
    points' neighbour sets are equal.

    By default the key is a fingerprint of the set: its size and the XOR of
    each member's two 64-bit identity hashes.  It is a plain hash
    aggregate that combines map-side, whatever the neighbour count, and
    two different sets agree on it with probability about 2^-128.  With
    ``exact=True`` the key is the sorted list of member identities itself
    (useful to check the fingerprint; it collects each list).

    Points are grouped by their cell key plus identity: the near-pair join
    already partitions rows by that cell key, so this needs no shuffle.
    """
    keys = [USER, "__sk", "cx", "cy", "pid_a", "pid_b"]
    attrs = [c for c in pairs.columns if c not in keys and c not in ("q_a", "q_b")]
    carried = [F.first(c).alias(c) for c in attrs]
    if exact:
        key = F.array_sort(F.collect_list(F.struct("q_a", "q_b")))
        agg = pairs.groupBy(*keys).agg(*carried, key.alias("neighbours"), F.count("*").alias("n_neighbours"))
    else:
        agg = pairs.groupBy(*keys).agg(*carried, F.count("*").alias("n_neighbours"),
                                       F.bit_xor("q_a").alias("__xa"), F.bit_xor("q_b").alias("__xb"))
        agg = agg.withColumn("neighbours", F.struct("n_neighbours", "__xa", "__xb")).drop("__xa", "__xb")
    return agg.drop("__sk", "cx", "cy")


def location_groups(nbr_points: DataFrame) -> DataFrame:
    """One row per location group with its composition and flags.

    ``nh``/``nt``/``nm`` count heads, tails and molecules among the group's
    points; ``cm`` is 1 if any point belongs to a carbon dioxide or methane
    object.  ``has_htm`` needs all four; ``has_ht`` a head and a tail with
    no molecule.  ``n_up_heads`` counts head points whose height exceeds
    their own tail's height clamped at zero (a missing tail counts as 0).
    """
    item = F.col("item")
    tail_clamped = F.greatest(F.coalesce(F.col("obj_tail_y"), F.lit(0.0)), F.lit(0.0))
    g = nbr_points.groupBy(USER, SUB, "neighbours").agg(
        F.count("*").alias("n_members"),
        F.count_if(item == "head").alias("nh"),
        F.count_if(item == "tail").alias("nt"),
        F.count_if(item == "molecule").alias("nm"),
        F.max("correct_molecule").alias("cm"),
        F.count_if((item == "head") & (F.col("y_axis") > tail_clamped)).alias("n_up_heads"))
    return g.withColumns(_group_flags())


def _group_flags() -> dict[str, Column]:
    has_htm = (F.col("nh") >= 1) & (F.col("nt") >= 1) & (F.col("nm") >= 1) & (F.coalesce(F.col("cm"), F.lit(0)) >= 1)
    has_ht = (F.col("nh") >= 1) & (F.col("nt") >= 1) & (F.col("nm") == 0)
    return {"has_htm": has_htm, "has_ht": has_ht}


def point_sites(points: DataFrame) -> DataFrame:
    """Points collapsed to sites: one row per distinct location of a submission.

    Points at the same coordinates have the same near points, so they
    always share a neighbour set; a site carries its members' count, their
    composition (as in ``location_groups``) and the XOR of their identity
    hashes.  A point without both coordinates is a site of its own, keyed
    by its identity (``__ua``, ``__ub``).  Objects stacked on one spot (say,
    dropped at the canvas's default position) become one row, so the near
    join below never sees their pairs.
    """
    located = F.col("x_axis").isNotNull() & F.col("y_axis").isNotNull()
    item = F.col("item")
    tail_clamped = F.greatest(F.coalesce(F.col("obj_tail_y"), F.lit(0.0)), F.lit(0.0))
    keyed = points.withColumns({
        "__sk": F.coalesce(F.col(SUB), F.lit(NULL_SUBMISSION)),
        "__ua": F.when(~located, F.col("pid_a")),
        "__ub": F.when(~located, F.col("pid_b")),
    })
    return keyed.groupBy(USER, SUB, "__sk", "x_axis", "y_axis", "__ua", "__ub").agg(
        F.count("*").alias("n_members"),
        F.count_if(item == "head").alias("nh"),
        F.count_if(item == "tail").alias("nt"),
        F.count_if(item == "molecule").alias("nm"),
        F.max("correct_molecule").alias("cm"),
        F.count_if((item == "head") & (F.col("y_axis") > tail_clamped)).alias("n_up_heads"),
        F.bit_xor("pid_a").alias("site_a"),
        F.bit_xor("pid_b").alias("site_b"))


def site_neighbourhoods(sites: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Each site with ``n_neighbours`` and the ``neighbours`` fingerprint.

    Near sites are found with the same grid-cell equi-join as
    ``near_pairs``; a site's neighbour set is the union of the members of
    every near site (itself included), so its size is a sum of member
    counts and its XOR the XOR of the sites' XORs.  The fingerprint is
    therefore the one ``neighbour_sets`` gives each member point.  The
    aggregate groups by the join's cell key plus the site, so it needs no
    further shuffle.
    """
    cell = float(radius)
    located = F.col("x_axis").isNotNull() & F.col("y_axis").isNotNull()
    keyed = sites.withColumns({
        "cx": F.when(located, F.floor(F.col("x_axis") / cell)).otherwise(F.col("__ua")),
        "cy": F.when(located, F.floor(F.col("y_axis") / cell)).otherwise(F.col("__ub")),
        "__located": located,
    })
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    home = F.array(F.struct(F.lit(0).alias("dx"), F.lit(0).alias("dy")))
    others = keyed.select(
        F.col(USER).alias("q_user"), F.col("__sk").alias("q_sk"),
        F.col("__ua").alias("q_ua"), F.col("__ub").alias("q_ub"),
        F.col("x_axis").alias("qx"), F.col("y_axis").alias("qy"),
        F.col("n_members").alias("q_n"), F.col("site_a").alias("q_xa"), F.col("site_b").alias("q_xb"),
        F.col("cx").alias("qcx"), F.col("cy").alias("qcy"),
        F.explode(F.when(F.col("__located"), offsets).otherwise(home)).alias("o"))
    others = others.select(
        "q_user", "q_sk", "q_ua", "q_ub", "qx", "qy", "q_n", "q_xa", "q_xb",
        (F.col("qcx") + F.col("o.dx")).alias("q_cx"), (F.col("qcy") + F.col("o.dy")).alias("q_cy"))
    cond = ((F.col(USER) == F.col("q_user")) & (F.col("__sk") == F.col("q_sk"))
            & (F.col("cx") == F.col("q_cx")) & (F.col("cy") == F.col("q_cy")))
    same = (F.col("x_axis").eqNullSafe(F.col("qx")) & F.col("y_axis").eqNullSafe(F.col("qy"))
            & F.col("__ua").eqNullSafe(F.col("q_ua")) & F.col("__ub").eqNullSafe(F.col("q_ub")))
    near = F.coalesce(is_near(F.col("x_axis") - F.col("qx"), F.col("y_axis") - F.col("qy"), radius),
                      F.lit(False))
    # Both sides grow with the data: hash-partition both on the cell key.
    joined = keyed.hint("shuffle_hash").join(others, cond, "inner").where(same | near)
    # The submission id rides along as a key (it is fixed by ``__sk``), so
    # every carried value is numeric and the aggregate stays a hash aggregate.
    keys = [USER, "__sk", "cx", "cy", "x_axis", "y_axis", "__ua", "__ub", SUB]
    attrs = [c for c in sites.columns if c not in keys]
    agg = joined.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in attrs],
        F.sum("q_n").alias("n_neighbours"),
        F.bit_xor("q_xa").alias("__xa"), F.bit_xor("q_xb").alias("__xb"))
    agg = agg.withColumn("neighbours", F.struct("n_neighbours", "__xa", "__xb"))
    return agg.drop("__xa", "__xb", "cx", "cy")


def site_location_groups(site_nbrs: DataFrame) -> DataFrame:
    """``location_groups`` computed from sites: member figures are summed."""
    g = site_nbrs.groupBy(USER, SUB, "neighbours").agg(
        F.sum("n_members").alias("n_members"),
        F.sum("nh").alias("nh"), F.sum("nt").alias("nt"), F.sum("nm").alias("nm"),
        F.max("cm").alias("cm"), F.sum("n_up_heads").alias("n_up_heads"))
    return g.withColumns(_group_flags())


def group_structure(groups: DataFrame) -> DataFrame:
    """Per submission: location-group counts, flags and deflection counts."""
    s = groups.groupBy(USER, SUB).agg(
        F.count("*").cast("long").alias("n_location_groups"),
        F.max("n_members").cast("long").alias("largest_group"),
        F.sum("n_members").cast("long").alias("n_points"),
        F.count_if("has_htm").cast("long").alias("n_htm"),
        F.count_if("has_ht").cast("long").alias("n_ht"),
        F.sum(F.when(F.col("has_htm"), F.col("n_up_heads")).otherwise(0)).cast("long").alias("n_htm_ht_diff_pos"))
    return s.withColumns({
        "has_htm": (F.col("n_htm") > 0).cast("int"),
        "has_ht": (F.col("n_ht") > 0).cast("int"),
        "has_htm_ht_diff_pos": (F.col("n_htm_ht_diff_pos") > 0).cast("int"),
    })


def direction_counts(objects: DataFrame) -> DataFrame:
    """Per submission: arrows pointing up and down by shifted head minus tail height."""
    d = shift_y(F.col("head_y")) - shift_y(F.col("tail_y"))
    return objects.groupBy(USER, SUB).agg(
        F.count_if(d > 0).cast("long").alias("n_ht_diff_pos"),
        F.count_if(d < 0).cast("long").alias("n_ht_diff_neg"))


def extent_stats(points: DataFrame) -> DataFrame:
    """Per submission: point counts, bounds, means, ranges and two norms."""
    return _with_norms(points.groupBy(USER, SUB).agg(*_extent_aggs()))


def _extent_aggs() -> list:
    return [
        F.count("*").cast("long").alias("n"),
        sum(F.max((F.col("item") == it).cast("long")) for it in ITEMS).alias("n_item"),
        F.min("x_axis").alias("min_x"), F.max("x_axis").alias("max_x"), F.avg("x_axis").alias("mean_x"),
        F.min("y_axis").alias("min_y"), F.max("y_axis").alias("max_y"), F.avg("y_axis").alias("mean_y"),
    ]


def _with_norms(s: DataFrame) -> DataFrame:
    return s.withColumns({
        "x_range": F.col("max_x") - F.col("min_x"),
        "y_range": F.col("max_y") - F.col("min_y"),
        "c_max": F.sqrt(F.col("max_x") ** 2 + F.col("max_y") ** 2),
        "c_mean": F.sqrt(F.col("mean_x") ** 2 + F.col("mean_y") ** 2),
    })


# Object-name fragments counted per submission, and the feature each feeds.
NAME_PATTERNS = {
    "n_path": "path",
    "n_carbon": "carbon",
    "n_methane": "methane",
    "n_nitrogen": "nitrogen",
    "n_sulfur": "sulfur",
}


def kind_counts(points: DataFrame) -> DataFrame:
    """Per submission: points per item kind and per object-name fragment."""
    return points.groupBy(USER, SUB).agg(*_kind_aggs())


def _kind_aggs() -> list:
    oid = F.col("object_id")
    aggs = [F.count_if(F.col("item") == it).cast("long").alias(f"n_{it}") for it in ITEMS]
    aggs += [F.count_if(F.coalesce(oid.contains(frag), F.lit(False))).cast("long").alias(name)
             for name, frag in NAME_PATTERNS.items()]
    return aggs


def point_summary(points: DataFrame) -> DataFrame:
    """All summary features and the arrow directions in one aggregation.

    Directions are read from head points, which carry their object's head
    and tail heights (an arrow with a head height always has a head point).
    """
    head = F.col("item") == "head"
    d = F.col("obj_head_y") - F.col("obj_tail_y")
    s = points.groupBy(USER, SUB).agg(
        *_extent_aggs(), *_kind_aggs(),
        F.count_if(head & (d > 0)).cast("long").alias("n_ht_diff_pos"),
        F.count_if(head & (d < 0)).cast("long").alias("n_ht_diff_neg"))
    return _with_norms(s)


SUMMARY_FEATURES = [
    "n", "n_item", "max_x", "max_y", "min_x", "min_y", "mean_x", "mean_y",
    "n_head", "n_tail", "n_molecule", "n_path", "n_carbon", "n_methane", "n_nitrogen", "n_sulfur",
    "x_range", "y_range", "c_max", "c_mean",
]
STRUCTURAL_FEATURES = [
    "has_htm", "has_ht", "n_htm", "n_ht",
    "has_htm_ht_diff_pos", "n_htm_ht_diff_pos", "n_ht_diff_pos", "n_ht_diff_neg",
]
