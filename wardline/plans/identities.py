"""Record linkage: which person records and desk registrations describe one human being."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import parse_month_first
from wardline.operators.components import components
from wardline.sources.store import stored
from wardline.sources.tables import Tables


def _some(text: Column) -> Column:
    return F.when(text != "", text)


def _spellings(name: str) -> Column:
    """The name, and the name without each of its characters.

    Names that one insertion, deletion or replacement makes equal share one of
    these; so do some others, which must be told apart afterwards.
    """
    cut = F.transform(
        F.sequence(F.lit(1), F.char_length(name)),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))),
    )
    return F.array_distinct(F.concat(F.array(name), cut))


def people_records(t: Tables) -> DataFrame:
    """``(record, source, record_id, first, last, marks)``; ``marks`` are the birth date and postal code, where known."""
    first, last = (_some(F.lower(F.trim(c))) for c in ("first_name", "last_name"))
    born = parse_month_first("date_of_birth").cast("string")
    post = _some(F.upper(F.replace("postal_code", F.lit(" "), F.lit(""))))
    marks = F.array_compact(F.array(F.concat(F.lit("born "), born), F.concat(F.lit("post "), post)))
    sources = [
        t.raw(name).select(
            F.concat(F.lit(f"{name} "), record_id).alias("record"),
            F.lit(name).alias("source"),
            F.col(record_id).alias("record_id"),
            first.alias("first"),
            last.alias("last"),
            marks.alias("marks"),
        )
        for name, record_id in (("person", "person_id"), ("registration", "registration_id"))
    ]
    return sources[0].unionByName(sources[1])


def meeting_names(names: DataFrame) -> DataFrame:
    """``(name, meet)`` for the distinct ``names(name)``: any two that are at most one character apart share a ``meet``.

    Each name meets at itself and at those close names that have more close
    ones than it has, so a common name with a great many misspellings waits for
    them at one place.  Names that share a ``meet`` can be two characters apart.
    """
    spelled = names.distinct().withColumn("spelling", F.explode(_spellings("name")))
    other = spelled.select("spelling", F.col("name").alias("meet"))
    close = spelled.join(other, "spelling").filter(F.levenshtein("name", "meet", 1) >= 0).select("name", "meet").distinct()
    many = {f"{c}_close": F.expr(f"count(*) OVER (PARTITION BY {c})") for c in ("name", "meet")}
    return close.withColumns(many).filter("(meet_close, meet) >= (name_close, name)").select("name", "meet")


def matching_records(records: DataFrame) -> DataFrame:
    """``(a, b)``: enough links between records to join all that match, directly or by a chain.

    Records with the same names and mark all match, so each links to one of
    them, and only these stand for their names in what follows.  Names are far
    fewer than records, so close ones are found once, apart from the records,
    which then meet by the mark and by one place for either name.  This keeps
    blocks small even for a date that stands for unknown on a great many records.
    """
    named = records.filter("first IS NOT NULL AND last IS NOT NULL").select("record", "first", "last", F.explode("marks").alias("mark"))
    same = ["mark", "first", "last"]
    leaders = stored(named.groupBy(*same).agg(F.min("record").alias("leader")), "leaders")
    alike = named.join(leaders, same).select(F.col("record").alias("a"), F.col("leader").alias("b"))
    blocked = leaders
    for c in ("first", "last"):
        places = stored(meeting_names(leaders.select(F.col(c).alias("name"))), f"{c}-names")
        blocked = blocked.join(places.select(F.col("name").alias(c), F.col("meet").alias(f"by_{c}")), c)
    other = blocked.select("mark", "by_first", "by_last", *[F.col(c).alias(f"other_{c}") for c in ("first", "last", "leader")])
    close = [F.levenshtein(F.col(c), F.col(f"other_{c}"), 1) >= 0 for c in ("first", "last")]
    near = blocked.join(other, ["mark", "by_first", "by_last"]).filter("leader < other_leader").filter(close[0] & close[1])
    return alike.union(near.select("leader", "other_leader")).filter("a <> b")


def duplicate_people(spark: SparkSession, data) -> DataFrame:
    """Every record that shares its human being with another, with the smallest ids of its group.

    Two records match if both their names are at most one character apart and
    they share the birth date or the postal code.
    """
    records = people_records(Tables.of(spark, data))
    groups = components(matching_records(records)).withColumnRenamed("node", "record")
    members = stored(groups.join(records.select("record", "source", "record_id"), "record"), "members")
    smallest = lambda source: F.min(F.when(F.col("source") == source, F.col("record_id"))).alias(f"{source}_id")
    found = members.groupBy("component").agg(smallest("person"), smallest("registration"), F.count("*").alias("group_size"))
    return members.join(found, "component").select("source", "record_id", "person_id", "registration_id", "group_size")
