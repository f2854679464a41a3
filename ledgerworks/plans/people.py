"""Different people over any choice of company, centre and job type, and the staff directory.

People cannot be added up: someone with two centres or two companies would count
twice. So every person gets a number, and a stored summary keeps, for each month,
company, centre and job type, which numbers were there, 64 to a word of bits.
Words are combined with a bitwise or, which Spark does inside its ordinary hash
aggregation, and the bits that are set are counted last. The answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks import config as C
from ledgerworks.operators.core import global_rank
from ledgerworks.plans import payroll, workforce
from ledgerworks.session import new_work_dir
from ledgerworks.sources.tables import Sources

CHOICES = ("empresa", "center_name", "job_type")
WORD = 64


def people_summary(src: Sources) -> DataFrame:
    """``period, empresa, center_name, job_type, word, bits``: who stands in the monthly headcount by centre.

    A person is their CUIL's digits or, without digits, company and employee id.
    People of one company and centre have neighbouring numbers, so they share
    words. Store the result to answer many questions from it.
    """
    digits = F.regexp_replace("cuil", "[^0-9]", "")
    person = F.when(digits != "", digits).otherwise(F.concat_ws("/", "empresa", "employee_id"))
    known = payroll.employees(src).select("empresa", "employee_id", person.alias("person"))
    center = F.when(F.trim("center_name") != "", F.col("center_name")).otherwise(F.lit(C.UNASSIGNED))
    rows = (workforce.headcount_by_center(src).join(known, ["empresa", "employee_id"])
            .select("period", "empresa", center.alias("center_name"), "job_type", "person").distinct())
    rows = src.pin(rows)
    homes = rows.groupBy("person").agg(F.min(F.struct("empresa", "center_name")).alias("home"))
    numbers = global_rank(homes, [F.col("home"), F.col("person")], "number").select("person", "number")
    bit = F.expr(f"shiftleft(1L, CAST(number % {WORD} AS INT))")
    return (rows.join(numbers, "person").groupBy("period", *CHOICES, F.expr(f"number div {WORD}").alias("word"))
            .agg(F.bit_or(bit).alias("bits")))


def count_people(summary: DataFrame, period_from: str, period_to: str, companies: Sequence[str] | None = None,
                 centers: Sequence[str] | None = None, job_types: Sequence[str] | None = None) -> int:
    """Different people in a range of months who meet one of each list given; a list left out admits all."""
    chosen = summary.where(F.col("period").between(period_from, period_to))
    for column, values in zip(CHOICES, (companies, centers, job_types)):
        if values is not None:
            chosen = chosen.where(F.col(column).isin(list(values)))
    words = chosen.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0))).first()[0]


def distinct_people(summary: DataFrame) -> DataFrame:
    """Different people per month, quarter and year, under every choice of company, centre and job type.

    A null leaves its dimension open.
    """
    year, month = "substr(period, 1, 4)", "CAST(substr(period, 5, 2) AS INT)"
    spans = F.expr(f"inline(array(struct('month' AS span_type, period AS span), "
                   f"struct('quarter' AS span_type, concat({year}, 'Q', ({month} + 2) div 3) AS span), "
                   f"struct('year' AS span_type, {year} AS span)))")
    fixed = ["span_type", "span", "word"]
    # Months are merged into their spans first, so the choices multiply fewer rows.
    merged = summary.select(*CHOICES, "word", "bits", spans).groupBy(*fixed, *CHOICES).agg(F.bit_or("bits").alias("bits"))
    sets = [[F.col(c) for c in (*fixed, *chosen)] for n in range(len(CHOICES) + 1) for chosen in combinations(CHOICES, n)]
    words = merged.groupingSets(sets, *fixed, *CHOICES).agg(F.bit_or("bits").alias("bits"))
    return words.groupBy("span_type", "span", *CHOICES).agg(F.sum(F.bit_count("bits")).cast("bigint").alias("people"))


def stored_people_summary(src: Sources) -> DataFrame:
    """:func:`people_summary` written once and read back."""
    summary, path = people_summary(src), new_work_dir(src.spark, "people_summary")
    summary.write.parquet(path)
    return src.spark.read.schema(summary.schema).parquet(path)


def staff_directory(src: Sources, locale: str = "es") -> DataFrame:
    """The current active staff in alphabetical order of a language, with its place in the list.

    Names are compared by the language's collation rules: letters first, then
    accents, then case. Equal names follow company and employee id. The sort is
    spread over the cluster.
    """
    active = workforce.current_active_roster(src)
    listed = global_rank(active.withColumn("_name", F.collate("employee_name", locale)),
                         [F.col("_name"), F.col("empresa"), F.col("employee_id")], "list_position")
    return listed.select("list_position", "empresa", "employee_id", "employee_name", "cuil", "site_code",
                         "position_name", "job_type", "center_name")
