"""Matching encounters to claims by date, provider id and fuzzy provider name.

For every encounter the best claim is the first by tier (1 perfect: same
day and same first NPI; 2 near: within the date threshold; 3 everything
else), then by day distance (undated claims first), then by name score,
then by claim id. Scoring every claim of a member against every encounter
of that member would pair them all; instead:

* Claims are collapsed first to one row per (member, date, first NPI,
  name): rows equal in those fields tie on everything but ``Id``, so only
  the smallest ``Id`` (then latest version) can win.
* Because the order is tier then distance, a winner lies on the
  encounter's own day, on the nearest claim day before or after it, or
  among undated claims. Those days are found with range windows over the
  distinct claim and encounter dates of each member (a set bounded by the
  calendar), and claims are equi-joined on ``(member, date)``.

This finds winners beyond the threshold too, which a band join would miss,
and never forms a Cartesian product for the member-blocked matchers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import false_if_null, name_score
from carelake.operators.ranking import first_per_key

PERFECT = "PERFECT_MATCH"
NEAREST = "NEAREST_CLAIM_FOUND"
HIGH = "NPPES_MATCH_HIGH_CONFIDENCE"
STATE_VERIFIED = "FUZZY_MATCH_STATE_VERIFIED"
NO_CLAIM = "NO_RELATED_CLAIM"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and labels of one matcher."""

    threshold: int
    fold_case: bool
    # (minimum score, label, requires equal state), checked in order after the date tiers.
    name_tiers: tuple[tuple[float, str, bool], ...]


TIERED_RULES = MatchRules(
    threshold=7,
    fold_case=False,
    name_tiers=((0.9, HIGH, False), (0.8, "FUZZY_PROVIDER_MATCH", False), (0.6, STATE_VERIFIED, True)),
)
FUZZY_RULES = MatchRules(
    threshold=0,
    fold_case=True,
    name_tiers=(
        (0.9, HIGH, False),
        (0.8, "FUZZY_PROVIDER_MATCH_HIGH", False),
        (0.7, "FUZZY_PROVIDER_MATCH_MED", False),
        (0.6, STATE_VERIFIED, False),
    ),
)
# Any-member matching in which claims within a week of the encounter outrank undated ones.
FUZZY_WINDOW_RULES = replace(FUZZY_RULES, threshold=7)


def first_npi(c: Column | str = "renderingProviderNpi") -> Column:
    return F.get(F.col(c) if isinstance(c, str) else c, 0)


def _status(rules: MatchRules, d: Column, npi1: Column, enc_npi: Column, score: Column, same_state: Column) -> Column:
    s = F.when((d == 0) & (npi1 == enc_npi), PERFECT).when((d > 0) & (d <= rules.threshold), NEAREST)
    for minimum, label, needs_state in rules.name_tiers:
        cond = score >= minimum
        if needs_state:
            cond = cond & same_state
        s = s.when(cond, label)
    return s.otherwise(NO_CLAIM)


def _tier(status: Column) -> Column:
    return F.when(status == PERFECT, 1).when(status == NEAREST, 2).otherwise(3)


def claims_same_day_match(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Every same-day claim of the encounter's member, flagged by whether any claim NPI equals its NPI."""
    e, c = encounters.alias("e"), claims.alias("c")
    on = (F.col("e.memberId") == F.col("c.memberId")) & (F.col("c.serviceStartDate") == F.col("e.encounter_dos"))
    npi = F.col("e.encounter_npi")
    perfect = false_if_null(F.exists(F.col("c.renderingProviderNpi"), lambda x: x == npi))
    return e.join(c, on, "inner").select(
        "e.encounter_id",
        "c.Id",
        F.col("c.serviceStartDate").alias("claimDos"),
        F.col("c.renderingProviderNpi").alias("claimProviderNPI"),
        F.col("e.encounter_dos").alias("encounterDos"),
        F.col("e.encounter_npi").alias("encounterNPI"),
        F.when(perfect, "perfect_match").otherwise("review_required").alias("match_status"),
        (~perfect).alias("review_required"),
    )


def name_similarity(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Exact and case-folded name scores of every same-day claim of the encounter's member."""
    e, c = encounters.alias("e"), claims.alias("c")
    on = (F.col("e.memberId") == F.col("c.memberId")) & (F.col("c.serviceStartDate") == F.col("e.encounter_dos"))
    a, b = F.col("c.renderingProviderName"), F.col("e.provider_name")
    return e.join(c, on, "inner").select(
        "e.encounter_id",
        "c.Id",
        name_score(a, b, fold_case=False).alias("score_exact"),
        name_score(a, b, fold_case=True).alias("score_folded"),
    )


def _neg_micros(ts: Column) -> Column:
    return -F.unix_micros(ts)


def _collapse(claims: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the smallest ``Id``, then the latest version, with ``carry`` columns of that row."""
    best = F.min(
        F.struct(
            F.col("Id").alias("Id"),
            _neg_micros(F.col("lastUpdatedAt")).alias("_nlu"),
            F.col("lastUpdatedAt").alias("lastUpdatedAt"),
            *[F.col(c).alias(c) for c in carry],
        )
    ).alias("_best")
    return claims.groupBy(*keys).agg(best).select(
        *keys, "_best.Id", "_best.lastUpdatedAt", *[F.col(f"_best.{c}").alias(c) for c in carry]
    )


def neighbour_days(enc_days: DataFrame, claim_days: DataFrame, block: Sequence[str]) -> DataFrame:
    """For each distinct (block, dos): the nearest claim day strictly before and after it.

    Both inputs are distinct dates per block key, so each window partition
    holds at most one row per calendar day.
    """
    tagged = enc_days.select(*block, F.col("dos").alias("_d"), F.lit(False).alias("_claim")).unionByName(
        claim_days.select(*block, F.col("claim_date").alias("_d"), F.lit(True).alias("_claim"))
    )
    base = Window.partitionBy(*block) if block else Window
    w = base.orderBy(F.unix_date(F.col("_d")))
    day = F.when(F.col("_claim"), F.col("_d"))
    return tagged.select(
        *block,
        "_d",
        "_claim",
        F.max(day).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("prev_day"),
        F.min(day).over(w.rangeBetween(1, Window.unboundedFollowing)).alias("next_day"),
    ).where(~F.col("_claim")).select(*block, F.col("_d").alias("dos"), "prev_day", "next_day")


def candidate_pairs(
    encounters: DataFrame,
    collapsed: DataFrame,
    block: Sequence[str],
    undated_by: Sequence[str],
) -> DataFrame:
    """Encounter rows paired with collapsed claims on candidate days, plus undated claims of the same block.

    ``encounters`` carries the block columns and ``dos``; ``collapsed`` the
    block columns and ``claim_date``. Undated claims join on the block keys.
    They differ for an encounter only by their score, so one per ``undated_by``
    (the block keys, and the name that is scored) is enough.
    """
    if not block:
        raise ValueError("candidate_pairs needs block keys")
    dated = collapsed.where(F.col("claim_date").isNotNull())
    enc_days = encounters.select(*block, "dos").distinct()
    claim_days = dated.select(*block, "claim_date").distinct()
    days = neighbour_days(enc_days, claim_days, block)
    cand_days = F.filter(F.array("dos", "prev_day", "next_day"), lambda x: x.isNotNull())
    e = (
        encounters.join(days, [*block, "dos"], "inner")
        .withColumn("claim_date", F.explode(cand_days))
        .drop("prev_day", "next_day")
    )
    on_dated = e.join(dated, [*block, "claim_date"], "inner")
    others = [c for c in collapsed.columns if c not in {*undated_by, "claim_date", "Id", "lastUpdatedAt"}]
    undated = _collapse(collapsed.where(F.col("claim_date").isNull()), undated_by, carry=others)
    enc = encounters.withColumn("claim_date", F.lit(None).cast("date"))
    on_undated = enc.join(undated, list(block), "inner")
    return on_dated.unionByName(on_undated.select(*on_dated.columns))


def _rank_and_pick(pairs: DataFrame, rules: MatchRules, name_col: str, state_col: str | None, name_tiebreak: bool) -> DataFrame:
    d = F.abs(F.datediff(F.col("claim_date"), F.col("dos"))).cast("bigint")
    score = name_score(F.col(name_col), F.col("provider_name"), rules.fold_case)
    same_state = (F.col(state_col) == F.col("encounter_state")) if state_col else F.lit(True)
    scored = pairs.withColumn("days_diff", d).withColumn("name_fuzzy_score", score)
    status = _status(rules, F.col("days_diff"), F.col("npi1"), F.col("encounter_npi"), F.col("name_fuzzy_score"), same_state)
    scored = scored.withColumn("match_status", status).withColumn("_tier", _tier(F.col("match_status")))
    order = [
        F.col("_tier").asc(),
        F.col("days_diff").asc_nulls_first(),
        F.col("name_fuzzy_score").desc_nulls_last(),
        F.col("Id").asc_nulls_last(),
        F.col("lastUpdatedAt").desc_nulls_last(),
    ]
    if name_tiebreak:
        order += [F.col(name_col).asc_nulls_first(), F.col("claim_date").asc()]
    best = first_per_key(scored, ["encounter_id"], order)
    return best.withColumn("review_required", F.col("match_status") != PERFECT)


def _dated_encounters(encounters: DataFrame, require_member: bool) -> DataFrame:
    cond = F.col("encounter_dos").isNotNull()
    if require_member:
        cond = cond & F.col("memberId").isNotNull()
    return encounters.where(cond).select(
        "encounter_id", "memberId", F.col("encounter_dos").alias("dos"), "encounter_npi", "provider_name", "encounter_state"
    )


def _claim_rows(claims: DataFrame) -> DataFrame:
    return claims.select(
        "Id", "memberId", F.col("serviceStartDate").alias("claim_date"), first_npi().alias("npi1"),
        "renderingProviderName", "memberState", "lastUpdatedAt",
    )


def claims_tiered_match(encounters: DataFrame, claims: DataFrame, rules: MatchRules = TIERED_RULES) -> DataFrame:
    """Best claim of the same member by exact, near-date, case-sensitive name and state tiers."""
    enc = _dated_encounters(encounters, require_member=True)
    c = _claim_rows(claims).where(F.col("memberId").isNotNull())
    collapsed = _collapse(c, ["memberId", "claim_date", "npi1", "renderingProviderName"], carry=["memberState"])
    pairs = candidate_pairs(enc, collapsed, ["memberId"], ["memberId", "renderingProviderName"])
    best = _rank_and_pick(pairs, rules, "renderingProviderName", "memberState", name_tiebreak=False)
    return best.select(
        "encounter_id", "Id", F.col("claim_date").alias("claimDos"), F.col("npi1").alias("claimProviderNPI"),
        "match_status", "days_diff", "name_fuzzy_score", "review_required",
    )


def member_provider_names(member_provider: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (memberId, providerName) of member assignments joined to the provider directory."""
    mp, p = member_provider.alias("mp"), providers.alias("p")
    return (
        mp.join(p, F.col("mp.providerNPI") == F.col("p.providerNPI"), "inner")
        .select(F.col("mp.memberId").alias("memberId"), F.col("p.providerName").alias("name"))
        .distinct()
    )


def _with_names(claims: DataFrame, names: DataFrame) -> DataFrame:
    """Each claim once per name of its member, or once with a NULL name."""
    return claims.join(names, "memberId", "left")


#: Members with more names than this have them looked up by letter sequences; the others' are all compared.
MANY_NAMES = 50


def _by_number_of_names(names: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``names`` of members with up to ``MANY_NAMES``, and of those with more; None if there are none."""
    many = names.groupBy("memberId").agg(F.count("*").alias("_n")).where(F.col("_n") > MANY_NAMES).select("memberId")
    if many.isEmpty():
        return names, None
    return names.join(many, "memberId", "left_anti"), names.join(many, "memberId", "left_semi")


def _best_of_many(queries: DataFrame, many: DataFrame, fold_case: bool) -> DataFrame:
    """For each distinct ``(memberId, provider_name)``: the member's name with the highest score, then the smallest, NULL first.

    Queries of members without a name in ``many`` are left out before their letters are looked at.
    """
    pool = many.withColumns({"Id": F.lit(None).cast("string"), "lastUpdatedAt": F.lit(None).cast("timestamp")})
    queries = queries.join(many.select("memberId").distinct(), "memberId", "left_semi")
    return best_by_name(queries, pool, ["memberId"], fold_case).select("memberId", "provider_name", "name")


def _with_best_names(pairs: DataFrame, best: DataFrame, how: str) -> DataFrame:
    best = best.withColumnsRenamed({"memberId": "_m", "provider_name": "_pn"})
    on = (F.col("memberId") == F.col("_m")) & F.col("provider_name").eqNullSafe(F.col("_pn"))
    return pairs.join(best, on, how).drop("_m", "_pn")


def _perfect_pairs(encounters: DataFrame, claims: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """Encounters with the claims of their own day and first NPI (and the same ``block`` columns)."""
    same = claims.withColumns({"dos": F.col("claim_date"), "encounter_npi": F.col("npi1")})
    return encounters.join(same, [*block, "dos", "encounter_npi"], "inner")


FUZZY_COLUMNS = ["encounter_id", "Id", "claimDos", "providerName", "match_status", "name_fuzzy_score", "review_required"]


def claims_fuzzy_match(
    encounters: DataFrame, claims: DataFrame, names: DataFrame, rules: MatchRules = FUZZY_RULES
) -> DataFrame:
    """Best claim of the same member, scored against the member's provider names (case-folded).

    All claims of a member share its names, so the best name depends on the member and the encounter's
    provider name only. It is found once for these, not for each claim. Apart from a claim with
    the encounter's own NPI, only the first claim of a day can win.
    """
    enc = _dated_encounters(encounters, require_member=True)
    c = _claim_rows(claims).where(F.col("memberId").isNotNull())
    per_day = _collapse(c, ["memberId", "claim_date"]).withColumn("npi1", F.lit(None).cast("string"))
    perfect = _perfect_pairs(enc, _collapse(c, ["memberId", "claim_date", "npi1"]), ["memberId"])
    pairs = candidate_pairs(enc, per_day, ["memberId"], ["memberId"])
    pairs = pairs.unionByName(perfect.select(*pairs.columns))

    few, many = _by_number_of_names(names)
    score = name_score(F.col("name"), F.col("provider_name"), rules.fold_case)
    compared = enc.select("memberId", "provider_name").distinct().join(few, "memberId")
    best_names = first_per_key(compared, ["memberId", "provider_name"], [score.desc_nulls_last(), F.col("name").asc_nulls_first()])
    if many is not None:
        best_names = best_names.unionByName(_best_of_many(enc, many, rules.fold_case))
    pairs = _with_best_names(pairs, best_names, "left")
    best = _rank_and_pick(pairs, rules, "name", None, name_tiebreak=True)
    return best.select(
        "encounter_id", "Id", F.col("claim_date").alias("claimDos"), F.col("name").alias("providerName"),
        "match_status", "name_fuzzy_score", "review_required",
    )


def _best_named(pairs: DataFrame, keys: Sequence[str], fold_case: bool) -> DataFrame:
    """Per ``keys``: the candidate with the highest name score, then smallest ``Id``, latest version, smallest name."""
    scored = pairs.withColumn("_score", name_score(F.col("name"), F.col("provider_name"), fold_case))
    order = [
        F.col("_score").desc_nulls_last(),
        F.col("Id").asc_nulls_last(),
        F.col("lastUpdatedAt").desc_nulls_last(),
        F.col("name").asc_nulls_first(),
    ]
    return first_per_key(scored, list(keys), order).drop("_score")


#: Length of the letter sequences that names are found by.
GRAM = 3


def _grams(df: DataFrame, name: str, fold_case: bool) -> DataFrame:
    """``df`` once for each letter sequence of ``name``, as ``_gram``; shorter names have none."""
    text = F.lower(name) if fold_case else F.col(name)
    places = F.when(F.length(text) >= GRAM, F.sequence(F.lit(1), F.length(text) - (GRAM - 1)))
    return df.withColumn("_gram", F.explode(F.transform(places, lambda i: F.substring(text, i, F.lit(GRAM)))))


def _named_alike(q_named: DataFrame, named: DataFrame, keys: list[str], fold_case: bool) -> tuple[DataFrame, DataFrame]:
    """Pairs of query and pool names that can hold the best score, and a lower bound of that score for each query.

    The pool names that share one of a query's two rarest letter sequences give the bound, ``_floor``. It
    limits the edits that a better name can be away to ``_edits``. Each edit breaks up to ``GRAM``
    sequences, so such a name shares one of any ``GRAM * _edits + 1`` of them; the rarest are looked
    up. ``_indexed`` is false for queries too short for that, or without a bound; they have no pairs.
    """
    per_query = [*keys, "provider_name"]
    index = _grams(named.select(*keys, "name").distinct(), "name", fold_case).distinct()
    common = index.groupBy(*keys, "_gram").agg(F.count("*").alias("_names"))
    # One row per query, with its sequences from the rarest on; those that no pool name has come first, with 0.
    grams = _grams(q_named, "provider_name", fold_case).join(common, [*keys, "_gram"], "left")
    by_rarity = F.sort_array(F.collect_list(F.struct(F.coalesce("_names", F.lit(0)).alias("names"), "_gram")))
    grams = grams.groupBy(*per_query).agg(by_rarity.alias("_grams"))
    known = F.filter("_grams", lambda g: g["names"] > 0)
    score = F.max(name_score(F.col("name"), F.col("provider_name"), fold_case))
    rarest = grams.select(*per_query, F.explode(F.slice(known, 1, 2)["_gram"]).alias("_gram"))
    floor = rarest.join(index, [*keys, "_gram"]).groupBy(*per_query).agg(score.alias("_floor"))
    limits = q_named.join(floor, per_query, "left")
    # A pool name has at most _lb / _floor letters, and at most (1 - _floor) of them are edits.
    limits = limits.withColumn("_edits", F.when(F.col("_floor") > 0, F.floor((1 - F.col("_floor")) / F.col("_floor") * F.col("_lb") + 1e-6)))
    limits = limits.withColumn("_indexed", false_if_null(GRAM * F.col("_edits") + 1 <= F.col("_lb") - (GRAM - 1)))
    needed = limits.where("_indexed").select(*per_query, "_edits").join(grams, per_query)
    first = F.slice("_grams", 1, (GRAM * F.col("_edits") + 1).cast("int"))
    needed = needed.select(*per_query, F.explode(F.filter(first, lambda g: g["names"] > 0)["_gram"]).alias("_gram"))
    pairs = needed.select(*per_query, "_gram").join(index, [*keys, "_gram"]).select(*per_query, "name").distinct()
    return pairs, limits


def best_by_name(queries: DataFrame, pool: DataFrame, keys: Sequence[str], fold_case: bool) -> DataFrame:
    """For each distinct ``(keys, provider_name)`` of ``queries``, the best ``pool`` row of the same ``keys``.

    Best is the highest ``name_score`` of the pool's ``name`` against
    ``provider_name``, then the smallest ``Id``, latest ``lastUpdatedAt`` and
    smallest name, exactly as if every pool row were scored. Names are found
    by the letter sequences they share (see ``_named_alike``). The few names
    that resemble nothing, or are very short, are compared by length instead:
    an edit distance is at least the difference in length, so a pool name of
    (folded) length ``la`` scores at most ``1 - |la - lb| / max(length(name), 1)``,
    and only lengths that can reach the known bound are joined. A query left
    without a scored candidate (a NULL name, or a pool of NULL names) falls
    back to the pool's first row by ``Id``, version and name.
    """
    fold = F.lower if fold_case else (lambda c: c)
    keys = list(keys)
    q = queries.select(*keys, "provider_name").distinct()
    q_named = q.where(F.col("provider_name").isNotNull()).withColumn("_lb", F.length(fold(F.col("provider_name"))))
    named = pool.where(F.col("name").isNotNull()).withColumns(
        {"_la": F.length(fold(F.col("name"))), "_len": F.greatest(F.length("name"), F.lit(1))}
    )
    cols = [*keys, "provider_name", "name", "Id", "lastUpdatedAt"]

    alike, limits = _named_alike(q_named, named, keys, fold_case)
    scored = alike.join(named, [*keys, "name"]).select(*cols)

    # The distinct (length, folded length) pairs of the pool's names: a set
    # bounded by the longest name, whatever the number of rows.
    lengths = named.select(*keys, "_la", "_len").distinct()
    bound = F.lit(1.0) - F.abs(F.col("_la") - F.col("_lb")) / F.col("_len")
    reach = _join_on(limits.where("NOT _indexed"), lengths, keys).where(F.col("_floor").isNull() | (bound >= F.col("_floor")))
    scored = scored.unionByName(reach.select(*keys, "provider_name", "_la", "_len").join(named, [*keys, "_la", "_len"], "inner").select(*cols))

    fallback = first_per_key(
        pool.withColumn("_one", F.lit(1)), [*keys, "_one"],
        [F.col("Id").asc_nulls_last(), F.col("lastUpdatedAt").desc_nulls_last(), F.col("name").asc_nulls_first()],
    ).drop("_one")
    fallback_pairs = _join_on(q, fallback, keys).select(*cols)
    return _best_named(scored.unionByName(fallback_pairs), [*keys, "provider_name"], fold_case)


def _join_on(left: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys``; with no keys, pair every left row with ``small``, a table of bounded size, broadcast."""
    return left.join(small, list(keys), "inner") if keys else left.join(F.broadcast(small), how="inner")


def _nearest_claim_days(days: DataFrame, claim_days: DataFrame) -> DataFrame:
    """Per row of ``neighbour_days``: the claim days at the smallest distance (the day itself, or the nearer neighbours)."""
    same = claim_days.select(F.col("claim_date").alias("dos"), F.lit(True).alias("_same"))
    return days.join(same, "dos", "left").select(
        "dos", F.when(F.col("_same"), F.array(F.col("dos"))).otherwise(_nearer_neighbours()).alias("_days")
    )


def _nearer_neighbours() -> Column:
    """Of ``prev_day`` and ``next_day``, the one nearer to ``dos``, or both."""
    before = F.datediff(F.col("dos"), F.col("prev_day"))
    after = F.datediff(F.col("next_day"), F.col("dos"))
    nearer = F.array(
        F.when(after.isNull() | (before <= after), F.col("prev_day")),
        F.when(before.isNull() | (after <= before), F.col("next_day")),
    )
    return F.filter(nearer, lambda x: x.isNotNull())


def claims_fuzzy_match_any_member(
    encounters: DataFrame, claims: DataFrame, names: DataFrame, rules: MatchRules = FUZZY_RULES
) -> DataFrame:
    """Best claim among all claims of any member, scored against provider names (case-folded).

    A winner is, in this order:

    * perfect (same day, same first NPI), found by an equi-join on both;
    * the best-named claim of the nearest other day with claims, if that lies
      within ``rules.threshold`` days;
    * the best-named undated claim, as these sort before every dated one, or,
      when there are none, the best-named claim of the nearest day.

    The last two depend on the encounter only through its provider name and
    day, so they are found per distinct provider name, or per (day, provider
    name), and joined back. Claims are collapsed to one row per (day, name)
    first, since rows equal there tie on all but ``Id``. Names are compared
    through ``best_by_name``, which finds them by the letter sequences they
    share, so no encounter or provider name is paired with every claim.
    """
    enc = _dated_encounters(encounters, require_member=False).drop("memberId")
    rows = _claim_rows(claims)
    # Names are joined to claims last, when each member has one a day, or only those that an encounter meets.
    by_name = _collapse(_with_names(_collapse(rows, ["memberId", "claim_date"]), names), ["claim_date", "name"])
    met = enc.select(F.col("dos").alias("claim_date"), F.col("encounter_npi").alias("npi1")).distinct()
    same_npi = _collapse(rows.join(met, ["claim_date", "npi1"], "left_semi"), ["memberId", "claim_date", "npi1"])
    few, many = _by_number_of_names(names)
    with_many = None if many is None else many.select("memberId").distinct()
    with_few = same_npi if many is None else same_npi.join(with_many, "memberId", "left_anti")
    perfect = _perfect_pairs(enc, _collapse(_with_names(with_few, few), ["claim_date", "npi1", "name"]))
    if many is not None:
        pairs = _perfect_pairs(enc, same_npi.join(with_many, "memberId", "left_semi"))
        perfect = perfect.unionByName(_with_best_names(pairs, _best_of_many(pairs, many, rules.fold_case), "inner").select(*perfect.columns))

    undated = by_name.where(F.col("claim_date").isNull()).drop("claim_date")
    dated = by_name.where(F.col("claim_date").isNotNull())
    claim_days = dated.select("claim_date").distinct()
    days = neighbour_days(enc.select("dos").distinct(), claim_days, [])
    cols = [*enc.columns, "claim_date", "npi1", "name", "Id", "lastUpdatedAt"]

    def on_days(per_day: DataFrame) -> DataFrame:
        """Encounters with the best-named claim of each of their ``_days``."""
        e_days = enc.join(per_day, "dos", "inner").withColumn("claim_date", F.explode("_days")).drop("_days")
        best = best_by_name(e_days, dated, ["claim_date"], rules.fold_case)
        best = best.withColumnsRenamed({"claim_date": "_cd", "provider_name": "_pn"})
        on = (F.col("claim_date") == F.col("_cd")) & F.col("provider_name").eqNullSafe(F.col("_pn"))
        return e_days.join(best, on, "inner").withColumn("npi1", F.lit(None).cast("string")).select(*cols)

    pairs = perfect.select(*cols)
    rest = enc
    if rules.threshold > 0:
        near = days.select("dos", F.filter(_nearer_neighbours(), lambda x: F.abs(F.datediff(x, "dos")) <= rules.threshold).alias("_days")).where("size(_days) > 0")
        pairs = pairs.unionByName(on_days(near))
        days, rest = days.join(near, "dos", "left_anti"), enc.join(near, "dos", "left_anti")
    if not undated.isEmpty():
        best = best_by_name(rest, undated, [], rules.fold_case).withColumnRenamed("provider_name", "_pn")
        others = rest.join(best, F.col("provider_name").eqNullSafe(F.col("_pn")), "inner").drop("_pn")
        others = others.withColumns({"claim_date": F.lit(None).cast("date"), "npi1": F.lit(None).cast("string")}).select(*cols)
    else:
        others = on_days(_nearest_claim_days(days, claim_days))
    best = _rank_and_pick(pairs.unionByName(others), rules, "name", None, name_tiebreak=True)
    return best.select(
        "encounter_id", "Id", F.col("claim_date").alias("claimDos"), F.col("name").alias("providerName"),
        "match_status", "name_fuzzy_score", "review_required",
    )


def encounters_without_claims(encounters: DataFrame, claims: DataFrame, threshold: int = 7) -> DataFrame:
    """Dated encounters with no claim of the same member within ``threshold`` days.

    The nearest claim day on each side comes from ``neighbour_days``, so no
    encounter is paired with the member's claims.
    """
    enc = _dated_encounters(encounters, require_member=True)
    claim_days = (
        claims.where(F.col("memberId").isNotNull() & F.col("serviceStartDate").isNotNull())
        .select("memberId", F.col("serviceStartDate").alias("claim_date"))
        .distinct()
    )
    days = neighbour_days(enc.select("memberId", "dos").distinct(), claim_days, ["memberId"])
    same = claim_days.select("memberId", F.col("claim_date").alias("dos"), F.lit(True).alias("_same"))
    near = (
        days.join(same, ["memberId", "dos"], "left")
        .where(
            F.col("_same").isNull()
            & (F.col("prev_day").isNull() | (F.datediff(F.col("dos"), F.col("prev_day")) > threshold))
            & (F.col("next_day").isNull() | (F.datediff(F.col("next_day"), F.col("dos")) > threshold))
        )
        .select("memberId", "dos")
    )
    return enc.join(near, ["memberId", "dos"], "left_semi").select(
        "encounter_id", "memberId", F.col("dos").alias("encounter_dos")
    )
