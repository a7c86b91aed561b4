"""Recoded tables for analysis: client demographics and grantee characteristics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import squish
from cohortlens.functions.text import replace_in_order
from cohortlens.operators.frames import order_levels, override_values, recode, to_wide
from cohortlens.operators.tabulate import percent_text
from cohortlens.plans.cleaning import clean_grantee_master_frame, unique_client_rows
from cohortlens.session import cut_lineage, write_table
from cohortlens.sources import read_table

# Ethnicity codes 1 to 26, in order; 88 stands for several answers.
ETHNICITIES = (
    "Chinese", "Asian Indian", "Filipino", "Vietnamese", "Korean", "Japanese", "African American", "Jamaican",
    "Haitian", "Nigerian", "Somali", "Mexican", "Puerto Rican", "Salvadoran", "Cuban", "Dominican", "Guatemalan",
    "Native Hawaiian", "Samoan", "Chamorro", "English", "German", "Irish", "Italian", "Polish", "Scottish",
)
SEVERAL_CODE, SEVERAL_LABEL = 88, "2+ ethnicities selected"
ROUNDS = tuple(f"Round {n}" for n in range(1, 6))
ALL_ROUNDS = "All Rounds"


# Codebooks of client answers: each code with the spellings that stand for it.
CODEBOOKS = {
    "insurance_status": {
        1: ("Private Insurance",), 2: ("Medi-Cal/Medi-Care", "Public Insurance"), 3: ("No insurance/Indigent", "Uninsured"),
        4: ("Other", "Other Insurance"), 5: ("Veterans Benefits",),
    },
    "sexual_orientation": {
        1: ("Asexual",), 2: ("Bisexual",), 3: ("Lesbian/Gay", "Gay or Lesbian"), 4: ("Other", "Another Orientation"), 5: ("Pansexual",),
        6: ("Same Gender Loving",), 7: ("Straight", "Straight/Heterosexual"),
    },
    "gender_identity": {
        1: ("Genderqueer",), 2: ("Man/boy", "Male"), 3: ("Non-binary", "Nonbinary"), 4: ("Transgender man/boy", "Transgender Male"),
        5: ("Transgender woman/girl", "Transgender Female"), 6: ("Two-spirit",), 7: ("Woman/girl", "Female"),
    },
}


def _answered(text: Column) -> Column:
    """Whether a squished text is an answer, told in any case."""
    lower = F.lower(text)
    refused = lower.isin("don't know", "prefer not to answer") | (lower.startswith("no ") & lower.endswith(" selected"))
    return F.coalesce((text != "") & ~refused, F.lit(False))


def collapse(column: str, kept: tuple[str, ...], other: str) -> Column:
    """The kept label that a text equals in any case, else ``other``; null without an answer."""
    text = squish(column)
    label = F.lit(other)
    for value in kept:
        label = F.when(F.lower(text) == value.lower(), F.lit(value)).otherwise(label)
    return F.when(_answered(text), label)


def recode_demographics_frame(profiles: DataFrame) -> DataFrame:
    """Ethnicity as one code, the first race listed, and language and housing in few levels."""
    answers = F.filter(F.transform(F.split("ethnicity", ","), squish), _answered)
    several, only = F.size(answers) > 1, F.get(answers, F.lit(0))
    code = F.array_position(F.array(*(F.lit(e.lower()) for e in ETHNICITIES)), F.lower(only)).cast("int")
    return unique_client_rows(profiles).select(
        squish("client_system_id").alias("client_system_id"),
        F.when(several, F.lit(SEVERAL_CODE)).when(code > 0, code).alias("ethnicity_code"),
        F.when(several, F.lit(SEVERAL_LABEL)).otherwise(only).alias("ethnicity_group"),
        squish(F.get(F.split("race", ","), F.lit(0))).alias("first_race"),
        collapse("preferred_language", ("English", "Spanish"), "Other").alias("preferred_language_group"),
        collapse("primary_language", ("English", "Spanish"), "Other").alias("primary_language_group"),
        collapse("housing_status", ("Housed", "Unhoused"), "Other (i.e. treatment facility)").alias("housing_group"))


def recode_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the clean client demographics for analysis and save them."""
    return write_table(recode_demographics_frame(read_table(spark, data_dir, "client_profiles")), "recoded_demographics")


def grantee_characteristics_frame(grantees: DataFrame) -> DataFrame:
    """Grants by characteristic, level and funding round, with shares both ways."""
    region = F.when(F.col("region") == 11, F.lit("Statewide")).when(
        F.col("region").between(1, 10), F.concat(F.lit("Region "), F.col("region").cast("string")))
    values = {"grant_track": squish("grant_track"), "entity_type": squish("entity_type"), "ebp_group": F.col("ebp_group"), "region": region}
    long = grantees.filter(F.col("round_label").isin(*ROUNDS)).select("round_label", F.inline(F.array(*(
        F.struct(F.lit(name).alias("characteristic"), value.alias("level")) for name, value in values.items()))))
    counts = long.filter(F.col("level") != "").groupBy("characteristic", "level").agg(
        *(F.count_if(F.col("round_label") == r).alias(r) for r in ROUNDS), F.count(F.lit(1)).alias(ALL_ROUNDS))
    cells = counts.select("characteristic", "level", F.col(ALL_ROUNDS).alias("_level_n"), F.inline(F.array(*(
        F.struct(F.lit(r).alias("round"), F.col(r).alias("n")) for r in (*ROUNDS, ALL_ROUNDS)))))
    round_n = F.sum("n").over(Window.partitionBy("characteristic", "round"))
    share = F.coalesce(percent_text(F.col("n"), round_n), F.lit("0.0"))
    return cells.select(
        "characteristic", "level", "round", "n", (100.0 * F.col("n") / F.col("_level_n")).alias("pct_of_level"),
        F.when(round_n > 0, 100.0 * F.col("n") / round_n).otherwise(0.0).alias("pct_of_round"),
        F.concat(F.col("n").cast("string"), F.lit(" ("), share, F.lit("%)")).alias("cell"))


def grantee_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grantee characteristics by funding round and over all rounds."""
    return grantee_characteristics_frame(clean_grantee_master_frame(
        read_table(spark, data_dir, "grantees"), read_table(spark, data_dir, "county_regions")))


REGIONS = (*(f"Region {n}" for n in range(1, 11)), "Statewide")


def grantee_table_frame(grantees: DataFrame, county_regions: DataFrame) -> DataFrame:
    """Grantee characteristics as printed: a row for each level, a column for each round.

    Cells are counts with the share of their round.  A grant without a region gets that of
    its county.  ``position`` orders the rows of a characteristic: regions by number, all
    other levels from the most to the least frequent.
    """
    by_county = county_regions.select("county", F.col("region").cast("int").alias("value"))
    cells = grantee_characteristics_frame(override_values(grantees, by_county, "county", "region", only_over=[None]))
    wide = to_wide(cells, ["characteristic", "level"], "round", "cell", [*ROUNDS, ALL_ROUNDS])
    total = cells.where(F.col("round") == ALL_ROUNDS).select("characteristic", "level", "n")
    place = Window.partitionBy("characteristic").orderBy(order_levels("level", REGIONS).asc_nulls_last(), F.desc("n"), "level")
    return wide.join(total, ["characteristic", "level"]).select(
        "characteristic", F.row_number().over(place).alias("position"), "level",
        *(F.col(r).alias(r.lower().replace(" ", "_")) for r in (*ROUNDS, ALL_ROUNDS)))


def grantee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed table of grantee characteristics by funding round; saved as a table."""
    county_regions = read_table(spark, data_dir, "county_regions")
    grantees = clean_grantee_master_frame(read_table(spark, data_dir, "grantees"), county_regions)
    return write_table(grantee_table_frame(grantees, county_regions), "grantee_table")


def code_client_answers_frame(profiles: DataFrame) -> DataFrame:
    """Each client's answers with their codes; an answer outside the codebook has no code."""
    columns = ["client_system_id"]
    for field, book in CODEBOOKS.items():
        text = squish(field)
        answer = F.when(_answered(text) & (F.lower(text) != "not applicable"), text)
        codes = {spelling.lower(): code for code, spellings in book.items() for spelling in spellings}
        columns += [answer.alias(field), recode(F.lower(answer), codes).alias(f"{field}_code")]
    return unique_client_rows(profiles).withColumn("client_system_id", squish("client_system_id")).select(*columns)


def code_client_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code insurance, sexual orientation and gender identity by the evaluation's codebooks.

    Writes the coded table, and every answer that has no code with its number of clients.
    """
    coded = write_table(code_client_answers_frame(read_table(spark, data_dir, "client_profiles")), "coded_client_answers")
    fields = F.array(*(F.struct(F.lit(f).alias("field"), F.lower(f).alias("answer"), F.col(f"{f}_code").alias("code")) for f in CODEBOOKS))
    uncoded = coded.select(F.inline(fields)).where("answer is not null and code is null").groupBy("field", "answer").agg(F.count(F.lit(1)).alias("n"))
    write_table(uncoded, "answers_without_code")
    return coded


# Corrections of measure labels, applied in this order after white space is squished.
LABEL_CORRECTIONS = ((r"\bIntial\b", "Initial"), (r"Pediatric Symptom Checklist \(PSC\)", "PSC-35"))


def measure_label_inventory_frame(episodes: DataFrame) -> DataFrame:
    """Every measure label as exported, with its corrected instrument and time point."""
    labels = episodes.select(F.inline(F.array(
        F.struct(F.col("pre_measure_s").alias("label"), F.lit(1).alias("pre")), F.struct(F.col("post_measure_s").alias("label"), F.lit(0).alias("pre")))))
    counts = labels.where("label is not null").groupBy("label").agg(F.sum("pre").alias("n_pre"), F.sum(1 - F.col("pre")).alias("n_post"))
    text = replace_in_order(squish("label"), LABEL_CORRECTIONS)
    parts = r"(?i)^(.*?)(initial|follow up (\d+))(.*)$"
    timed = text.rlike(parts)
    number = F.regexp_extract(text, parts, 3)
    time = F.when(timed, F.when(number == "", "Initial").otherwise(F.concat(F.lit("Follow Up "), number)))
    rest = F.when(timed, F.concat(F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 4))).otherwise(text)
    return counts.select("label", F.nullif(F.upper(squish(rest)), F.lit("")).alias("instrument"), time.alias("time_point"), "n_pre", "n_post")


def measure_label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of every measure in the discharge export; writes unclear ones for review."""
    labels = cut_lineage(measure_label_inventory_frame(read_table(spark, data_dir, "episodes")))
    write_table(labels.where("instrument is null or time_point is null"), "unclear_measure_labels")
    return labels
