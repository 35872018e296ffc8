"""Procedure grouping: map procedure codes to sections by ordered code ranges.

Range matching runs on the *distinct* procedure codes (bounded by the code
vocabulary), against the broadcast range table; the small code-to-section
map is then broadcast back to the claim lines.  Claim lines are therefore
never in a nested-loop join, and a very frequent code causes no shuffle skew
when lines are tagged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.codes import code_class, section_number
from claimwise.functions.numbers import round_decimals
from claimwise.operators.ranges import first_match, keyed_range_join, last_match, range_join
from claimwise.operators.relational import broadcast_if_small
from claimwise.plans.claims import groupable_lines, paid_medical_lines

# Section given to codes that no range contains, in the code match table.
UNCLASSIFIED = "To be classified later"
# Columns of tagged claim lines (before the section columns).
TAG_COLUMNS = [
    "deid_clm_id", "clm_line_no", "deid_pat_id", "rend_npi", "rend_taxonomy_cd_desc", "place_of_srv_cd",
    "proc_cd", "allowed_charge_amt_src", "srv_start_dt",
]


def distinct_claim_codes(scan: DataFrame) -> DataFrame:
    """Distinct procedure codes of the scanned lines (no ``$`` or null codes) with line counts and class."""
    counts = groupable_lines(scan).groupBy("proc_cd").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("code_class", code_class("proc_cd"))


def ranges_with_fixes(ranges: DataFrame, fixes: DataFrame) -> DataFrame:
    """Range statements followed by correction rows (null ``seq``), distinct, with class keys."""
    rows = ranges.select("seq", "section", "range_start", "range_end").unionByName(
        fixes.select(F.lit(None).cast("int").alias("seq"), "section", "range_start", "range_end")
    ).distinct()
    return (
        rows.withColumn("start_class", code_class("range_start"))
        .withColumn("end_class", code_class("range_end"))
        .withColumn("spans_classes", ~F.col("start_class").eqNullSafe(F.col("end_class")))
    )


def range_join_codes(codes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every (code, range statement) with range_start <= code <= range_end as plain strings."""
    c = codes.select("proc_cd").distinct()
    r = ranges.select("seq", "section", "range_start", "range_end")
    return range_join(c, r).select("proc_cd", "seq", "section")


def class_range_join(codes: DataFrame, ranges: DataFrame) -> DataFrame:
    """As ``range_join_codes``, kept only where the code's class equals the range start's class."""
    c = codes.select("proc_cd").distinct().withColumn("_cc", code_class("proc_cd"))
    r = ranges.select("seq", "section", "range_start", "range_end").withColumn("_rc", code_class("range_start"))
    return keyed_range_join(c, r, "_cc", "_rc").select("proc_cd", "seq", "section")


def last_match_section(pairs: DataFrame) -> DataFrame:
    """One section per code: the containing statement with the greatest ``seq`` (last wins)."""
    best = last_match(pairs, "proc_cd", "seq", ["seq", "section"])
    return best.withColumn("sec_no", section_number("seq"))


def first_section_per_code(class_pairs: DataFrame) -> DataFrame:
    """One section per code: the same-class statement with the smallest ``seq``, with group numbers.

    Sections are numbered in binary order of the smallest code assigned to
    them; the numbering window runs over the distinct sections only.
    """
    best = first_match(class_pairs, "proc_cd", "seq", ["seq", "section"])
    firsts = best.groupBy("section").agg(F.min("proc_cd").alias("_first"))
    numbered = firsts.select(
        "section", F.concat(F.lit("prcg_"), F.row_number().over(Window.orderBy("_first")).cast("string")).alias("prcg_no")
    )
    return best.join(broadcast_if_small(numbered), "section").select("proc_cd", "seq", "section", "prcg_no")


def code_coverage_report(codes: DataFrame, class_pairs: DataFrame) -> DataFrame:
    """Codes matching no same-class range (``unmatched``) or several (``duplicate``)."""
    m = class_pairs.groupBy("proc_cd").agg(F.count(F.lit(1)).alias("n_matches"))
    j = codes.select("proc_cd", F.col("n").alias("n_lines")).join(m, "proc_cd", "left")
    j = j.withColumn("n_matches", F.coalesce("n_matches", F.lit(0)).cast("long"))
    problem = F.when(F.col("n_matches") == 0, "unmatched").when(F.col("n_matches") > 1, "duplicate")
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "proc_cd", "problem", "n_matches", "n_lines"
    )


def code_match_table(codes: DataFrame, class_pairs: DataFrame) -> DataFrame:
    """All same-class matches, plus unmatched codes marked for later classification."""
    unmatched = codes.select("proc_cd").join(class_pairs.select("proc_cd"), "proc_cd", "left_anti").select(
        "proc_cd", F.lit(None).cast("int").alias("seq"), F.lit(UNCLASSIFIED).alias("section")
    )
    return class_pairs.select("proc_cd", "seq", "section").unionByName(unmatched)


def tagging_lines(claims: DataFrame) -> DataFrame:
    """Paid medical professional lines projected to the tagging columns, distinct."""
    return paid_medical_lines(claims).select(*TAG_COLUMNS).distinct()


def section_map(claims: DataFrame, ranges: DataFrame) -> DataFrame:
    """Code-to-section map of the paid medical lines' codes by the ordered statements."""
    codes = paid_medical_lines(claims).select("proc_cd").filter(F.col("proc_cd").isNotNull()).distinct()
    return last_match_section(range_join_codes(codes, ranges)).select("proc_cd", "section", "sec_no")


def tag_lines(lines: DataFrame, code_map: DataFrame) -> DataFrame:
    """Attach section and section number to each line (null when untagged), via a broadcast map."""
    m = broadcast_if_small(code_map.select("proc_cd", "section", "sec_no"))
    return lines.join(m, "proc_cd", "left").select(*TAG_COLUMNS, "section", "sec_no")


def tag_claim_sections(claims: DataFrame, ranges: DataFrame) -> DataFrame:
    """Paid medical professional lines tagged with the last matching range statement."""
    return tag_lines(tagging_lines(claims), section_map(claims, ranges))


def section_fanout(scan: DataFrame, match_table: DataFrame) -> DataFrame:
    """Claims whose line count grows when each line is paired with every matching section.

    The pairing is not materialised: each code's number of matches is
    broadcast and summed per claim.
    """
    lines = groupable_lines(scan).select("deid_clm_id", "proc_cd")
    per_code = match_table.groupBy("proc_cd").agg(F.count(F.lit(1)).alias("_m"))
    j = lines.join(broadcast_if_small(per_code), "proc_cd", "left")
    counts = j.groupBy("deid_clm_id").agg(
        F.count(F.lit(1)).alias("n_before"), F.sum(F.coalesce("_m", F.lit(0))).cast("long").alias("n_after")
    )
    return counts.filter(F.col("n_after") > F.col("n_before"))


def provider_codes(scan: DataFrame) -> DataFrame:
    """Scanned lines per provider, claim and procedure code: all that the fan-out by provider needs."""
    return groupable_lines(scan).groupBy("rend_npi", "deid_clm_id", "proc_cd").agg(F.count(F.lit(1)).alias("n"))


def section_fanout_by_provider(lines: DataFrame, match_table: DataFrame) -> DataFrame:
    """Providers whose lines multiply when each is paired with every matching section, and the code most to blame.

    ``lines`` is the output of ``provider_codes``.  Nothing is paired: the
    lines of each provider and code are counted once and multiplied by the
    code's number of sections.
    """
    per_code = match_table.groupBy("proc_cd").agg(F.count(F.lit(1)).alias("_m"))
    j = lines.join(broadcast_if_small(per_code), "proc_cd")
    many = F.col("_m") > 1
    # Counts combine map-side, so a provider with very many lines is one row per code after the first shuffle.
    codes = j.groupBy("rend_npi", "proc_cd").agg(F.sum("n").alias("n"), F.first("_m").alias("_m"))
    added = F.col("n") * (F.col("_m") - 1)
    worst = codes.groupBy("rend_npi").agg(
        F.sum("n").alias("n_before"), F.sum(F.col("n") * F.col("_m")).alias("n_after"),
        F.min(F.when(many, F.struct((-added).alias("_less"), "proc_cd"))).alias("_worst"),
    ).filter(F.col("n_after") > F.col("n_before"))
    claims = j.filter(many).groupBy("rend_npi").agg(F.countDistinct("deid_clm_id").alias("claims"))
    return worst.join(claims, "rend_npi").select(
        "rend_npi", "n_before", "n_after", "claims", F.col("_worst.proc_cd").alias("top_code"))


def section_volume(tagged: DataFrame) -> DataFrame:
    """Lines, claims, providers and allowed amount per section (untagged lines grouped as null)."""
    return tagged.groupBy("sec_no", "section").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("deid_clm_id").alias("claims"),
        F.countDistinct("rend_npi").alias("providers"),
        round_decimals(F.sum("allowed_charge_amt_src"), 2).alias("allowed"),
    )


def section_decode(ranges: DataFrame, sec_no: str = "sec_353") -> DataFrame:
    """Name and code ranges of the statement with the given section number (none if not a number)."""
    m = re.fullmatch(r"sec_(\d+)", sec_no)
    cond = (F.col("seq") == int(m.group(1))) if m else F.lit(False)
    return ranges.filter(cond).select("section", "range_start", "range_end").distinct()


def number_appended_ranges(ranges: DataFrame) -> DataFrame:
    """Give appended rows (null ``seq``) numbers after the last statement, so they are applied last.

    Appended rows are numbered in (range_start, range_end, section) order; the
    windows run over the small range table only.
    """
    everything = Window.partitionBy()
    appended = Window.partitionBy(F.col("seq").isNull()).orderBy("range_start", "range_end", "section")
    seq = F.coalesce(F.col("seq"), F.coalesce(F.max("seq").over(everything), F.lit(0)) + F.row_number().over(appended))
    return ranges.withColumn("seq", seq.cast("int"))
