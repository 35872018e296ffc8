"""Corrections of the procedure section ranges, and what they change for the codes in use.

The range table is maintained by hand, so corrections arrive as an ordered
list: each one sees the table as the corrections before it left it.  They
are data (see ``CORRECTIONS``), applied as plain DataFrame steps to a table
of a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators.ranges import last_match, range_join
from claimwise.plans.claims import groupable_lines
from claimwise.plans.procedures import UNCLASSIFIED, number_appended_ranges, ranges_with_fixes

# Characters of a procedure text that identify a code to a reviewer.
DESCRIPTION_LENGTH = 30
# Length of a complete procedure code; shorter and longer ones can't be classified by a range fix.
CODE_LENGTH = 5


@dataclass(frozen=True)
class MoveEnd:
    """Every range that starts at ``start`` ends at ``end``, and belongs to ``section`` if one is named."""

    start: str
    end: str
    section: str | None = None

    def apply(self, ranges: DataFrame) -> DataFrame:
        mine = F.col("range_start") == self.start
        out = ranges.withColumn("range_end", F.when(mine, F.lit(self.end)).otherwise(F.col("range_end")))
        if self.section is None:
            return out
        return out.withColumn("section", F.when(mine, F.lit(self.section)).otherwise(F.col("section")))


@dataclass(frozen=True)
class DropSections:
    """The ranges of these sections go; their codes fall to the other ranges that hold them."""

    sections: tuple[str, ...]

    def apply(self, ranges: DataFrame) -> DataFrame:
        return ranges.filter(~F.coalesce(F.col("section").isin(list(self.sections)), F.lit(False)))


@dataclass(frozen=True)
class SetBounds:
    """The ranges of ``section`` run from ``start`` to ``end``."""

    section: str
    start: str
    end: str

    def apply(self, ranges: DataFrame) -> DataFrame:
        mine = F.col("section") == self.section
        return ranges.withColumns({
            "range_start": F.when(mine, F.lit(self.start)).otherwise(F.col("range_start")),
            "range_end": F.when(mine, F.lit(self.end)).otherwise(F.col("range_end")),
        })


# Overlapping drug assay, vaccine and molecular pathology ranges get new ends.
MOVED_ENDS = [
    MoveEnd("80143", "80304"),
    MoveEnd("80305", "80399"),
    MoveEnd("90460", "90475"),
    MoveEnd("81105", "81383", "Molecular Pathology Tier I"),
]
# Sections that overlap others and are not needed to group procedures.
UNNEEDED_SECTIONS = (
    "Prolonged Services",
    "Adaptive Behavior Services",
    "Non-Face-to-Face Evaluation and Management Services",
    "Hospital Observation Services",
    "Special Evaluation and Management Services",
    "Newborn Care Services",
    "Delivery/Birthing Room Attendance and Resuscitation Services",
    "Inpatient Neonatal Intensive Care Services and Pediatric and Neonatal Critical Care Services",
    "Cognitive Assessment and Care Plan Services",
    "Genomic Sequencing Procedures and Other Molecular Multianalyte Assays",
    "General Behavioral Health Integration Care Management",
)
CORRECTIONS = [
    *MOVED_ENDS,
    DropSections(UNNEEDED_SECTIONS),
    SetBounds("Diagnostic/Screening Processes or Results", "3006F", "33015"),
]


def corrected_ranges(ranges: DataFrame, fixes: DataFrame,
                     corrections: Sequence[MoveEnd | DropSections | SetBounds] = CORRECTIONS) -> DataFrame:
    """The range statements with ``fixes`` appended and all ``corrections`` made, in order.

    Appended ranges are numbered after the last statement, so they win where
    they overlap one.  Section numbers keep the gaps that dropped sections leave.
    """
    out = number_appended_ranges(ranges_with_fixes(ranges, fixes)).select("seq", "section", "range_start", "range_end")
    for correction in corrections:
        out = correction.apply(out)
    return out


def described_codes(scan: DataFrame) -> DataFrame:
    """Procedure codes of the scanned lines with their number of lines and the start of their smallest text."""
    return groupable_lines(scan).groupBy("proc_cd").agg(
        F.substring(F.min("proc_cd_desc"), 1, DESCRIPTION_LENGTH).alias("description"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def remapped_codes(codes: DataFrame, ranges: DataFrame, corrected: DataFrame) -> DataFrame:
    """Section of every code by the ranges as they were and as corrected, and which codes still need a range.

    ``codes`` is the output of ``described_codes``.  The last statement that
    holds a code gives its section.  ``to_fix`` marks complete codes that no
    corrected range holds.
    """
    def sections(statements: DataFrame, name: str) -> DataFrame:
        return last_match(range_join(codes.select("proc_cd"), statements), "proc_cd", "seq", ["section"]).select(
            "proc_cd", F.col("section").alias(name))

    j = codes.join(sections(ranges, "_before"), "proc_cd", "left").join(sections(corrected, "_after"), "proc_cd", "left")
    before, after = (F.coalesce(F.col(c), F.lit(UNCLASSIFIED)) for c in ("_before", "_after"))
    return j.select(
        "proc_cd", "description", before.alias("section_before"), after.alias("section"),
        (before != after).alias("changed"),
        (F.col("_after").isNull() & (F.length("proc_cd") == CODE_LENGTH)).alias("to_fix"), "n_lines",
    )
