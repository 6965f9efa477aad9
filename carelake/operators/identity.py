"""One key per person over synced patient records that are linked by member id, or by name and date of birth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import strip_ws
from carelake.operators.graph import connected_components


def _unless_blank(c: Column | str, value: Column) -> Column:
    return F.when(strip_ws(c) != "", value)


def patient_master_index(spark: SparkSession, patients: DataFrame) -> DataFrame:
    """One row per ``patient_key``: the smallest key of its person, and how many keys and member ids the person has.

    Records belong to one person if they share a patient key or a member id, or if both names and the
    date of birth agree, however long the chain of such links. Names compare without case and
    surrounding white space; dates are read in both ``yyyy-MM-dd`` and ``MM-dd-yyyy``. Blank values
    and impossible dates link nothing.

    Records are linked to the values they hold, not to each other, so a value that many records
    share costs one link a record. The first letter of an id tells keys from values, and sorts keys first.
    """
    born = F.coalesce(F.try_to_date("dob", "yyyy-MM-dd"), F.try_to_date("dob", "MM-dd-yyyy")).cast("string")
    names = [_unless_blank(c, F.lower(strip_ws(c))) for c in ("firstName", "lastName")]
    known = names[0].isNotNull() & names[1].isNotNull() & born.isNotNull()
    key = F.concat(F.lit("k"), "patient_key")
    member = _unless_blank("memberId", F.concat(F.lit("m"), "memberId"))
    person = F.when(known, F.concat(F.lit("n"), F.to_json(F.array(*names, born))))
    links = patients.select(key.alias("a"), F.explode(F.array_compact(F.array(key, member, person))).alias("b"))
    found = connected_components(spark, links)

    plain = lambda c: F.substring(c, 2, 1 << 30)
    kind = F.left("id", F.lit(1))
    sizes = found.groupBy("component").agg(F.count_if(kind == "k").alias("patient_keys"), F.count_if(kind == "m").alias("member_ids"))
    keys = found.where(kind == "k").join(sizes, "component")
    return keys.select(plain("id").alias("patient_key"), plain("component").alias("person_key"), "patient_keys", "member_ids")
