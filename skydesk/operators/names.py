"""Finding passengers by name as staff type it.

Names are compared by their form (see :mod:`skydesk.functions.names`). The
form is computed once per row by a vectorised UDF; matching is an equi-join on
the form, so lookups and duplicate detection are ordinary shuffles. Forms one
typing slip apart agree once a character is taken out of them, which makes
finding them an equi-join too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.functions.names import name_form


def _with_form(passengers: DataFrame) -> DataFrame:
    return passengers.select("passenger_id", "passenger_name").where(
        F.col("passenger_name").isNotNull()
    ).withColumn("name_form", name_form(F.col("passenger_name")))


def duplicate_passenger_names(passengers: DataFrame) -> DataFrame:
    """Name forms held by two or more distinct passenger ids."""
    return (
        _with_form(passengers)
        .groupBy("name_form")
        .agg(
            F.count_distinct("passenger_id").alias("n_passengers"),
            F.min("passenger_id").alias("min_passenger_id"),
            F.max("passenger_id").alias("max_passenger_id"),
        )
        .where(F.col("n_passengers") >= 2)
    )


def passenger_name_lookup(queries: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passengers whose name has the same form as a query string.

    ``queries`` has a string column ``query``; each distinct query gives one
    row per matching passenger row. Null queries and null names never match.
    """
    q = (
        queries.select("query").where(F.col("query").isNotNull()).distinct()
        .withColumn("name_form", name_form(F.col("query")))
    )
    return _with_form(passengers).join(q, "name_form").select("query", "passenger_id", "passenger_name")


#: Shorter forms are too easily a slip apart by chance, so they match only if equal.
SLIP_LENGTH = 8


def one_slip_apart(forms: DataFrame) -> DataFrame:
    """Pairs (name_form, other_form), both ways round, of different forms that one typing slip turns into each other.

    A slip adds, drops or replaces one character or swaps two neighbours.
    ``forms`` holds distinct name_form values. Each long enough form is listed
    whole and without each of its characters in turn; of two forms that agree
    in such a rest, the places and characters taken out tell whether one slip
    is enough.
    """
    long = forms.where(F.length("name_form") >= SLIP_LENGTH)
    taken = F.explode(F.sequence(F.lit(0), F.length("name_form"))).alias("at")
    rests = long.select("name_form", taken).select(
        "name_form",
        "at",
        F.expr("substring(name_form, at, if(at > 0, 1, 0))").alias("gone"),
        F.expr("if(at > 0, concat(substring(name_form, 1, at - 1), substring(name_form, at + 1)), name_form)").alias("rest"),
    )
    a, b = rests.alias("a"), rests.alias("b")
    added = (F.col("a.at") == 0) | (F.col("b.at") == 0)
    swapped = (F.abs(F.col("a.at") - F.col("b.at")) == 1) & (F.col("a.gone") == F.col("b.gone"))
    slip = added | (F.col("a.at") == F.col("b.at")) | swapped
    pairs = a.join(b, F.col("a.rest") == F.col("b.rest")).where(slip & (F.col("a.name_form") != F.col("b.name_form")))
    return pairs.select("a.name_form", F.col("b.name_form").alias("other_form")).distinct()


def named_passengers(passengers: DataFrame) -> DataFrame:
    """Distinct (passenger_id, passenger_name, name_form) of passengers with a name."""
    return _with_form(passengers.where(F.col("passenger_id").isNotNull()).distinct())


def booked_twice(reservations: DataFrame, named: DataFrame) -> DataFrame:
    """Pairs of passengers on one flight whose names are equal or one typing slip apart.

    ``named`` comes from :func:`named_passengers` and is read several times, so
    write it first. Similar forms are looked for once among all distinct names;
    on a flight, a passenger then meets only those with such a name.
    """
    forms = named.select("name_form").distinct()
    alike = one_slip_apart(forms).unionByName(forms.withColumn("other_form", F.col("name_form")))
    aboard = reservations.select("flight_id", "passenger_id").distinct().join(named, "passenger_id")
    first = aboard.join(alike, "name_form").select(
        "flight_id", F.col("passenger_id").alias("first_passenger_id"), F.col("passenger_name").alias("first_name"),
        F.col("name_form").alias("first_form"), F.col("other_form").alias("name_form"),
    )
    pairs = first.join(aboard, ["flight_id", "name_form"]).where("first_passenger_id < passenger_id")
    return pairs.select(
        "flight_id", "first_passenger_id", F.col("passenger_id").alias("second_passenger_id"),
        "first_name", F.col("passenger_name").alias("second_name"), (F.col("first_form") == F.col("name_form")).alias("same_form"),
    )
