"""Named queries over a folder of input tables.

Every function takes a ``SparkSession`` and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
write tables put them in a new folder below the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.plans import claims as cl
from claimwise.plans import drug_scores as ds
from claimwise.plans import member_changes as mc
from claimwise.plans import member_costs as mco
from claimwise.plans import members as mem
from claimwise.plans import model_tables as mt
from claimwise.plans import procedures as pr
from claimwise.plans import providers as pv
from claimwise.plans import range_corrections as rc
from claimwise.plans import reports as rp
from claimwise.plans import scoring as sc
from claimwise.sources.readers import Tables, read_table
from claimwise.sources.writers import job_folder, write_csv, write_table
from claimwise.streaming.claims_upsert import run_claims_upsert


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _model(t: Tables) -> sc.ScoringModel:
    return sc.ScoringModel.from_sheets(t.hcc_map, t.hcc_hierarchy, t.age_sex_bands, t.model_formulas, t.model_factors)


def _run(spark: SparkSession, base: str) -> sc.ScoringRun:
    t = _tables(spark, base)
    return sc.score_population(t.claim_lines, t.eligibility, _model(t))


# ---------------------------------------------------------------- members


def eligibility_span(spark, base):
    """First coverage start and last non-null coverage end per non-null member id."""
    return mem.eligibility_span(read_table(spark, base, "eligibility"))


def member_demographics(spark, base):
    """Distinct (id, gender, birth date) as delivered, with the year-boundary report age."""
    return mem.member_demographics(read_table(spark, base, "eligibility"))


def enrollment_cohort(spark, base):
    """Members enrolled for the period: continuing members plus (optionally) newborns."""
    return mem.enrollment_cohort(read_table(spark, base, "eligibility"))


def enrollment_months(spark, base):
    """Whole months from each distinct span start to the period end, and the ED variable name."""
    return mem.enrollment_months(read_table(spark, base, "eligibility"))


def member_ages(spark, base):
    """Age by year boundaries, elapsed age (days / 365.2453) and its floor, at the period end."""
    return mem.member_ages(read_table(spark, base, "eligibility"))


def diagnoses_long(spark, base):
    """Distinct (member, diagnosis code) from the five diagnosis columns; codes as delivered."""
    return mem.diagnoses_long(read_table(spark, base, "claim_lines"))


def member_diagnoses(spark, base):
    """Cohort members' distinct diagnoses with the gender and age used for condition mapping."""
    t = _tables(spark, base)
    return mem.member_diagnoses(t.claim_lines, mem.enrollment_cohort(t.eligibility))


def member_drug_codes(spark, base):
    """Distinct (member, HCPCS code) of drug procedure lines, codes as delivered."""
    return mem.member_drug_codes(read_table(spark, base, "claim_lines"))


def member_rx_classes(spark, base):
    """Distinct drug classes of each member from billed HCPCS codes (exact code match)."""
    t = _tables(spark, base)
    return mem.member_rx_classes(t.claim_lines, t.drug_codes)


# ---------------------------------------------------------------- model tables


def build_hcc_map(spark, base):
    """One row per valid diagnosis code and condition category, with its conditions."""
    return mt.build_hcc_map(read_table(spark, base, "hcc_map"))


def parse_age_conditions(spark, base):
    """Every distinct age condition text of the map with its parsed bounds."""
    return mt.parse_age_conditions(read_table(spark, base, "hcc_map"))


def build_hierarchy(spark, base):
    """Pairs (head category, category it suppresses) from the comma lists, in variable form."""
    return mt.build_hierarchy(read_table(spark, base, "hcc_hierarchy"))


def build_age_bands(spark, base):
    """Band labels as (model, variable, sex, age_lo, age_hi); ranges are closed, null hi is open."""
    return mt.build_age_bands(read_table(spark, base, "age_sex_bands"))


def fill_down_formulas(spark, base):
    """Formula sheet with blank model/variable/description/used cells filled from above, and group ids."""
    return mt.fill_down_formulas(read_table(spark, base, "model_formulas"))


def normalize_rules(spark, base):
    """Rule rows from the formula sheet: condition variables, variables set and zeroed."""
    return mt.normalize_rules(read_table(spark, base, "model_formulas"))


def build_factors_long(spark, base):
    """One coefficient per (model, variable, is_used, metal), rounded to 4 decimals."""
    return mt.build_factors_long(read_table(spark, base, "model_factors"))


def factors_wide(spark, base):
    """Coefficients with one numeric column per metal level."""
    return mt.factors_wide(read_table(spark, base, "model_factors"))


def enrollment_factors(spark, base):
    """Coefficient rows of the enrollment-duration variables (``ED_n``)."""
    return mt.enrollment_factors(mt.build_factors_long(read_table(spark, base, "model_factors")))


def code_sort_order(spark, base):
    """Distinct condition categories of the map in numeric order with a 1-based sort index."""
    return mt.code_sort_order(read_table(spark, base, "hcc_map"))


def build_scoring_model(spark, base):
    """Write the scoring tables and return one row per written table with its row count."""
    t = _tables(spark, base)
    m = _model(t)
    out = job_folder(spark, "scoring_model")
    tables = {
        "hcc_map": m.hcc_map,
        "hierarchy": m.hierarchy,
        "age_sex_bands": m.bands,
        "rules": m.rules,
        "factors_long": m.factors_long,
        "factors_wide": m.factors_wide,
        "drug_codes": t.drug_codes.select("rxc", "rxc_label", "hcpcs").distinct(),
    }
    counts = []
    for name, df in tables.items():
        path = os.path.join(out, name)
        written = write_table(df, path)
        counts.append((name, path, written.count()))
    return spark.createDataFrame(counts, "table_name string, path string, rows bigint")


# ---------------------------------------------------------------- scoring


def assign_hcc(spark, base):
    """Cohort members' condition categories, where the member meets the map's sex and age conditions."""
    return _run(spark, base).assigned


def sex_condition_audit(spark, base):
    """Count of diagnosis-to-category matches passing or failing the sex condition."""
    t = _tables(spark, base)
    diags = mem.member_diagnoses(t.claim_lines, mem.enrollment_cohort(t.eligibility))
    return sc.sex_condition_audit(diags, mt.build_hcc_map(t.hcc_map))


def apply_hierarchy(spark, base):
    """Condition categories each member keeps after more severe categories suppress the ones below them."""
    return _run(spark, base).held


def age_sex_variables(spark, base):
    """Each cohort member's age/sex band variable and enrollment-duration variable, with its model."""
    return _run(spark, base).variables


def unbanded_members(spark, base):
    """Cohort rows that get no age/sex band (and so no score), for audit."""
    t = _tables(spark, base)
    return sc.unbanded_members(mem.enrollment_cohort(t.eligibility), mt.build_age_bands(t.age_sex_bands))


def hcc_prevalence(spark, base):
    """Distinct members per category after the hierarchy, and before it."""
    r = _run(spark, base)
    return sc.hcc_prevalence(r.assigned, r.held)


def apply_rules(spark, base):
    """Each member's variables after the model's ordered grouping, severity and interaction rules."""
    return _run(spark, base).rule_vars


def score_breakdown(spark, base):
    """Per member and scoring variable, the five metal-level coefficients that make up the score."""
    return _run(spark, base).breakdown


def risk_scores(spark, base):
    """Sum of coefficients per member, model, gender, age and use flag, for each metal level."""
    return _run(spark, base).scores


def one_row_per_member(spark, base):
    """The final score table: exactly one score row per scored member."""
    return _run(spark, base).final


def score_members(spark, base):
    """Score the population; write the score table, the breakdown table and a CSV of scores."""
    r = _run(spark, base)
    out = job_folder(spark, "score_members")
    breakdown = write_table(r.breakdown, os.path.join(out, "score_breakdown"))
    scores = write_table(sc.one_row_per_member(sc.risk_scores(breakdown)), os.path.join(out, "scores"))
    write_csv(scores, os.path.join(out, "scores_csv"))
    return scores


def member_hcc_matrix(spark, base):
    """Wide member table: age, gender, band, model and one count column per category of ``vocabulary``."""
    t = _tables(spark, base)
    cohort = mem.enrollment_cohort(t.eligibility)
    hcc_map = mt.build_hcc_map(t.hcc_map)
    assigned = sc.assign_hcc(mem.member_diagnoses(t.claim_lines, cohort), hcc_map)
    vocab = [r["hcc"] for r in hcc_map.select("hcc").distinct().orderBy("hcc").collect()]
    return sc.member_hcc_matrix(cohort, assigned, mt.build_age_bands(t.age_sex_bands), vocab)


def demographic_risk(spark, base):
    """Age/sex-only risk: Silver coefficient of the band found by step lookup on elapsed age."""
    t = _tables(spark, base)
    return sc.demographic_risk(t.eligibility, mt.build_age_bands(t.age_sex_bands), mt.factors_wide(t.model_factors))


def _year_run(t: Tables, model: sc.ScoringModel, year: int) -> tuple[sc.ScoringRun, DataFrame]:
    """The scoring run of one calendar year and the claim lines of that year, which it takes diagnoses from."""
    period = mc.calendar_year(year)
    claims = t.claim_lines.filter(mem.in_period("srv_start_dt", period))
    return sc.score_population(claims, t.eligibility, model, period), claims


def member_score_change(spark, base, before: int = 2021, after: int = 2022):
    """Score the population for two calendar years, write both score tables and return each member's change."""
    t = _tables(spark, base)
    model, out = _model(t), job_folder(spark, "member_score_change")
    scores = [write_table(_year_run(t, model, year)[0].final, os.path.join(out, f"scores_{year}"))
              for year in (before, after)]
    return mc.score_change(*scores)


def condition_gaps(spark, base, before: int = 2021, after: int = 2022):
    """Write and return the follow-up list: conditions coded for a member in one year but not in the next."""
    t = _tables(spark, base)
    model = _model(t)
    (old, old_claims), (new, _) = _year_run(t, model, before), _year_run(t, model, after)
    gaps = mc.condition_gaps(old.held, sc.category_matches(old.diagnoses, model.hcc_map), old_claims,
                             new.cohort, new.assigned, new.final, model.hierarchy, model.factors_wide)
    return write_table(gaps, job_folder(spark, "condition_gaps"))


def member_rx_scores(spark, base):
    """Scores with the coefficients of the drug classes billed for each member; writes them and their breakdown."""
    t = _tables(spark, base)
    out = job_folder(spark, "member_rx_scores")
    # Both the breakdown and the scores read the score table: written once.
    final = write_table(_run(spark, base).final, os.path.join(out, "scores_without_drugs"))
    breakdown = ds.drug_breakdown(final, mem.member_rx_classes(t.claim_lines, t.drug_codes),
                                  mt.factors_wide(t.drug_factors))
    breakdown = write_table(breakdown, os.path.join(out, "drug_breakdown"))
    return write_table(ds.scores_with_drugs(final, breakdown), os.path.join(out, "scores"))


# ---------------------------------------------------------------- scores beside costs


def _scored_costs(spark, base) -> DataFrame:
    period_claims = cl.claims_period_extract(read_table(spark, base, "claim_lines"))
    return mco.scored_costs(_run(spark, base).final, period_claims)


def score_cost_fit(spark, base):
    """Mean score, mean cost and predictive ratio of ten equal groups of members by score, within each model."""
    return mco.score_cost_fit(_scored_costs(spark, base))


def provider_cost_per_risk(spark, base):
    """Cost per unit of member risk of each primary-care provider, beside that of all their members."""
    return mco.provider_cost_per_risk(_scored_costs(spark, base), mco.primary_providers(_scan(spark, base)))


# ---------------------------------------------------------------- score reports


def score_by_variable(spark, base):
    """Generic score: variables matched on name alone to every factor row, summed per metal."""
    t = _tables(spark, base)
    r = _run(spark, base)
    return rp.score_by_variable(r.variables, r.rule_vars, mt.build_factors_long(t.model_factors))


def score_slice(spark, base):
    """Members whose ``plan`` score lies in ``[lo, hi)``; null scores are outside."""
    return rp.score_slice(_run(spark, base).final)


def non_age_factors(spark, base):
    """Members' scoring variables other than age and sex variables (ED variables stay)."""
    r = _run(spark, base)
    return rp.non_age_factors(r.variables, r.rule_vars)


def top_risk_drivers(spark, base):
    """The ``k`` described factors most frequent among the slice's members (ties by variable)."""
    t = _tables(spark, base)
    r = _run(spark, base)
    return rp.top_risk_drivers(
        rp.score_slice(r.final), rp.non_age_factors(r.variables, r.rule_vars),
        mt.build_factors_long(t.model_factors), t.factor_labels,
    )


def score_summary(spark, base):
    """Per metal: n, min, quartiles, mean and max of the scores (exact, linear interpolation)."""
    return rp.score_summary(_run(spark, base).final)


def score_histogram(spark, base):
    """Member counts per right-closed score bin; out-of-range and null scores share a null bin."""
    return rp.score_histogram(_run(spark, base).final)


def score_levels(spark, base):
    """Each member's score with its right-closed risk level label (null at or below 1)."""
    return rp.score_levels(_run(spark, base).final)


def risk_driver_report(spark, base):
    """Write as CSV, and return, the five described factors that most members of each risk level have."""
    r = _run(spark, base)
    out = job_folder(spark, "risk_driver_report")
    # The scores are sums of the breakdown, and the report reads both: the breakdown is written once.
    breakdown = write_table(r.breakdown, os.path.join(out, "score_breakdown"))
    final = sc.one_row_per_member(sc.risk_scores(breakdown))
    report = rp.risk_driver_report(final, breakdown, read_table(spark, base, "factor_labels"))
    report = write_table(report, os.path.join(out, "report"))
    write_csv(report.coalesce(1).sortWithinPartitions("level", "position"), os.path.join(out, "report_csv"))
    return report


def scored_member_counts(spark, base):
    """Distinct members per model in the score table, plus the cohort's count under a null model."""
    r = _run(spark, base)
    return rp.scored_member_counts(r.final, r.cohort)


# ---------------------------------------------------------------- claims


def _scan(spark, base) -> DataFrame:
    return cl.scan_paid_medical_claims(read_table(spark, base, "claim_lines"))


def scan_paid_medical_claims(spark, base):
    """Paid medical professional claim lines with a rendering provider, as a distinct projection."""
    return _scan(spark, base)


def excluded_code_totals(spark, base):
    """Lines, claims and allowed amount of scanned lines with an internal or missing code."""
    return cl.excluded_code_totals(_scan(spark, base))


def cost_stats(spark, base):
    """Lines and mean/min/max allowed amount (2 decimals) per procedure code."""
    return cl.cost_stats(_scan(spark, base))


def procedure_place_counts(spark, base):
    """Lines per (procedure code, place of service); nulls are values."""
    return cl.procedure_place_counts(_scan(spark, base))


def place_of_service_candidates(spark, base):
    """The ``n`` most used places of service (ties at the cut kept), flagged when chosen."""
    return cl.place_of_service_candidates(_scan(spark, base))


def specialty_picklist(spark, base):
    """Distinct rendering specialties with line counts, marked when on the chosen list."""
    return cl.specialty_picklist(_scan(spark, base))


def picked_specialty_claims(spark, base):
    """Scanned lines of the chosen specialties only (the short list is applied as a literal set)."""
    return cl.picked_specialty_claims(_scan(spark, base))


def claim_flags(spark, base):
    """0/1 flags: provider has a taxonomy text; procedure text mentions a fee (any case)."""
    return cl.claim_flags(_scan(spark, base))


def duplicate_claim_lines(spark, base):
    """Claim lines delivered more than once, with row and distinct load-time counts."""
    return cl.duplicate_claim_lines(read_table(spark, base, "claim_lines"))


def claim_line_versions(spark, base):
    """Every delivered row numbered 1..n per claim line in arrival order, latest marked."""
    return cl.claim_line_versions(read_table(spark, base, "claim_lines"))


def claims_period_extract(spark, base):
    """Write the period claims table and return it."""
    out = job_folder(spark, "period_claims")
    return write_table(cl.claims_period_extract(read_table(spark, base, "claim_lines")), out)


def claims_intake_quarantine(spark, base):
    """Check claim lines; write the quarantine and the valid lines; return the quarantine."""
    t = _tables(spark, base)
    out = job_folder(spark, "claims_intake")
    # Only the small list of unknown member ids is written; each output then takes one pass over the lines.
    unknown = write_table(cl.unknown_members(t.claim_lines, t.eligibility), os.path.join(out, "unknown_members"))
    checked = cl.claim_intake_checks(t.claim_lines, unknown)
    write_table(cl.valid_claim_lines(checked), os.path.join(out, "valid"))
    return write_table(cl.claims_intake_quarantine(checked), os.path.join(out, "quarantine"))


def eligibility_intake(spark, base):
    """Check eligibility spans; write the quarantine and the clean table; return the clean table."""
    out = job_folder(spark, "eligibility_intake")
    checked = cl.eligibility_checks(read_table(spark, base, "eligibility"))
    write_table(cl.eligibility_quarantine(checked), os.path.join(out, "quarantine"))
    return write_table(cl.clean_eligibility(checked), os.path.join(out, "clean"))


def claims_upsert_stream(spark, base):
    """Stream the claim lines into a latest-version claims table and return the table."""
    return run_claims_upsert(spark, os.path.join(base, "claim_lines.parquet"), job_folder(spark, "claims_upsert"))


def claims_run_out(spark, base):
    """Claim-line completeness by service month: lines first arriving a given number of months later."""
    return cl.claims_run_out(read_table(spark, base, "claim_lines"))


def null_profile(spark, base):
    """Null count of every column of the claim-line and eligibility tables, with row counts."""
    t = _tables(spark, base)
    return cl.input_null_profile(t.claim_lines, t.eligibility)


def claim_sample(spark, base):
    """Every line of a repeatable pseudo-random share ``p`` of the claims."""
    return cl.claim_sample(read_table(spark, base, "claim_lines"))


def icd_descriptions(spark, base):
    """Distinct (code, text) pairs with the number of distinct texts of the code."""
    return cl.icd_descriptions(read_table(spark, base, "icd_dictionary"))


# ---------------------------------------------------------------- procedure grouping


def _codes(spark, base) -> DataFrame:
    return pr.distinct_claim_codes(_scan(spark, base))


def distinct_claim_codes(spark, base):
    """Procedure codes of the scanned claims with line counts and class letter."""
    return _codes(spark, base)


def ranges_with_fixes(spark, base):
    """Range statements followed by correction rows (null ``seq``), distinct, with class keys."""
    t = _tables(spark, base)
    return pr.ranges_with_fixes(t.proc_ranges, t.range_fixes)


def corrected_ranges(spark, base):
    """Range statements with fixes appended, overlapping ends moved and unneeded sections dropped."""
    t = _tables(spark, base)
    return rc.corrected_ranges(t.proc_ranges, t.range_fixes)


def remap_procedure_codes(spark, base):
    """Section of every claim procedure code before and after the range corrections.

    Writes the corrected ranges, the code-to-section map and, as CSV, the
    codes that still need a range.
    """
    t = _tables(spark, base)
    out = job_folder(spark, "remap_procedure_codes")
    corrected = write_table(rc.corrected_ranges(t.proc_ranges, t.range_fixes), os.path.join(out, "corrected_ranges"))
    # One row per code in use: small, and read by both range joins.
    codes = write_table(rc.described_codes(_scan(spark, base)), os.path.join(out, "codes"))
    remapped = write_table(rc.remapped_codes(codes, t.proc_ranges, corrected), os.path.join(out, "code_map"))
    write_csv(remapped.filter("to_fix").select("proc_cd", "description").coalesce(1), os.path.join(out, "codes_to_fix"))
    return remapped


def range_join_codes(spark, base):
    """Every (code, range statement) with range_start <= code <= range_end as plain strings."""
    return pr.range_join_codes(_codes(spark, base), read_table(spark, base, "proc_ranges"))


def class_range_join(spark, base):
    """As ``range_join_codes``, kept only where the code's class equals the range start's class."""
    return pr.class_range_join(_codes(spark, base), read_table(spark, base, "proc_ranges"))


def last_match_section(spark, base):
    """One section per code: the containing statement with the greatest ``seq`` (last wins)."""
    return pr.last_match_section(range_join_codes(spark, base))


def first_section_per_code(spark, base):
    """One section per code: the same-class statement with the smallest ``seq``, with group numbers."""
    return pr.first_section_per_code(class_range_join(spark, base))


def code_coverage_report(spark, base):
    """Codes matching no same-class range (``unmatched``) or several (``duplicate``)."""
    return pr.code_coverage_report(_codes(spark, base), class_range_join(spark, base))


def code_match_table(spark, base):
    """All same-class matches, plus unmatched codes marked for later classification."""
    return pr.code_match_table(_codes(spark, base), class_range_join(spark, base))


def _tagged(spark, base) -> DataFrame:
    # The code map is derived from the claims' distinct codes; writing it once (it is small) spares
    # the size check from computing it and gives the planner its real size for the broadcast.
    t = _tables(spark, base)
    code_map = write_table(pr.section_map(t.claim_lines, t.proc_ranges), job_folder(spark, "code_map"))
    return pr.tag_lines(pr.tagging_lines(t.claim_lines), code_map)


def tag_claim_sections(spark, base):
    """Tag claim lines with sections; save the code map and the tagged claims; return the tagged claims."""
    t = _tables(spark, base)
    out = job_folder(spark, "tag_claims")
    code_map = write_table(pr.section_map(t.claim_lines, t.proc_ranges), os.path.join(out, "code_map"))
    return write_table(pr.tag_lines(pr.tagging_lines(t.claim_lines), code_map), os.path.join(out, "tagged"))


def section_fanout(spark, base):
    """Claims whose line count grows when each line is paired with every matching section."""
    return pr.section_fanout(_scan(spark, base), code_match_table(spark, base))


def section_fanout_by_provider(spark, base):
    """Providers whose lines multiply when paired with every matching section, with the code most to blame."""
    t = _tables(spark, base)
    # The claims are read once: codes and counts both come from this narrow table.
    lines = write_table(pr.provider_codes(_scan(spark, base)), job_folder(spark, "provider_codes"))
    codes = lines.select("proc_cd").distinct()
    return pr.section_fanout_by_provider(lines, pr.code_match_table(codes, pr.class_range_join(codes, t.proc_ranges)))


def section_volume(spark, base):
    """Lines, claims, providers and allowed amount per section (untagged lines grouped as null)."""
    return pr.section_volume(_tagged(spark, base))


def section_decode(spark, base):
    """Name and code ranges of the statement with the given section number (none if not a number)."""
    return pr.section_decode(read_table(spark, base, "proc_ranges"))


# ---------------------------------------------------------------- providers


def provider_section_counts(spark, base):
    """Tagged lines per provider (npi, taxonomy) and section number, with the section name."""
    return pv.provider_section_counts(_tagged(spark, base))


def well_populated_sections(spark, base):
    """Sections with more than ``min_lines`` tagged lines, ranked by section number."""
    return pv.well_populated_sections(_tagged(spark, base))


def collapse_rare_sections(spark, base):
    """Provider counts with sections outside ``well`` folded into ``sec_oth``."""
    tagged = _tagged(spark, base)
    return pv.collapse_rare_sections(pv.provider_section_counts(tagged), pv.well_populated_sections(tagged))


def _matrix(spark, base, tagged: DataFrame | None = None):
    tagged = tagged if tagged is not None else _tagged(spark, base)
    counts = pv.provider_section_counts(tagged)
    sections = pv.section_list(pv.well_populated_sections(tagged))
    return pv.provider_section_matrix(counts, sections), sections


def provider_section_matrix(spark, base):
    """Wide provider-by-section matrix of tagged line counts, one zero-filled column per well-populated section."""
    return _matrix(spark, base)[0]


def _vectors(spark, base, tagged: DataFrame | None = None):
    tagged = tagged if tagged is not None else _tagged(spark, base)
    counts = pv.provider_section_counts(tagged)
    sections = pv.section_list(pv.well_populated_sections(tagged))
    # Statistics and PCA fits read the vectors several times: written once to the shared folder.
    vectors = write_table(pv.provider_section_vectors(counts, sections), job_folder(spark, "provider_vectors"))
    return vectors, sections


def section_covariance(spark, base):
    """Sample covariance of every ordered pair of section columns (long form)."""
    v, s = _vectors(spark, base)
    return pv.section_covariance(v, s)


def provider_pca_variance(spark, base):
    """Variance explained by components of the centred and scaled matrix (constant columns dropped)."""
    return pv.provider_pca_variance(_vectors(spark, base)[0])


def provider_pca_uncentered(spark, base):
    """Variance explained by components of the matrix scaled by root mean square, not centred."""
    return pv.provider_pca_uncentered(_vectors(spark, base)[0])


def provider_folds(spark, base):
    """A repeatable fold 1..k for every distinct rendering provider (hash of the npi)."""
    return pv.provider_folds(_scan(spark, base))


def pca_per_fold(spark, base):
    """Variance explained by the scaled PCA fitted separately within each chosen provider fold."""
    return pv.pca_per_fold(_vectors(spark, base)[0])


def pca_scores(spark, base):
    """Component scores of every provider, from scaling and components fitted on one fold."""
    return pv.pca_scores(_vectors(spark, base)[0])


def labelled_loadings(spark, base):
    """Loadings of the leading scaled components per section, with section names."""
    tagged = _tagged(spark, base)
    v, s = _vectors(spark, base, tagged)
    return pv.labelled_loadings(v, s, tagged.filter(F.col("sec_no").isNotNull()))


def provider_pca_job(spark, base):
    """Tag claims with the corrected ranges, build the matrix, fit and save the scaled PCA.

    Correction rows are appended after the range statements (numbered after
    the last statement), so they override the statements they overlap.
    """
    t = _tables(spark, base)
    out = job_folder(spark, "provider_pca")
    ranges = pr.ranges_with_fixes(t.proc_ranges, t.range_fixes)
    ranges = pr.number_appended_ranges(ranges)
    code_map = write_table(pr.section_map(t.claim_lines, ranges), os.path.join(out, "code_map"))
    tagged = write_table(pr.tag_lines(pr.tagging_lines(t.claim_lines), code_map), os.path.join(out, "tagged"))
    counts = pv.provider_section_counts(tagged)
    sections = pv.section_list(pv.well_populated_sections(tagged))
    vectors = write_table(pv.provider_section_vectors(counts, sections), os.path.join(out, "vectors"))
    n, keep = pv.non_constant_columns(vectors)
    k = min(pv.MAX_COMPONENTS, len(keep), n - 1)
    if k >= 1:
        pv.fit_scaled_pca(vectors, keep, k).write().save(os.path.join(out, "pca_model"))
    return write_table(pv.provider_pca_variance(vectors), os.path.join(out, "variance"))
