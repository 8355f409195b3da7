"""The workforce reports.

Each function takes typed tables (see `headcount.sources.typed`) and returns a lazy DataFrame.
Calling a report launches no Spark job. Aggregations are decomposable (min, max, mean, count),
so Spark combines them map-side before the shuffle and heavily repeated keys (a department
holding half the rows, one position holding a tenth) cost no more than any other key.

Some reports start from the same aggregate of the employees. They also take it as `measures`, so
that it is worked out once for all of them (see `MEASURES`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.columns import (
    contract_days,
    gender,
    pct_label,
    pct_text,
    performance_score,
)
from headcount.operators.stats import (
    month_pivot,
    range_stats,
    share_of_total,
    spread_by_category,
    top_k,
)
from headcount.schemas import (
    ACTIVE_STATUS,
    DAYS_PER_YEAR,
    MONTH_LABELS,
    MONTHS,
    NOT_AN_EXIT,
    REFERRAL_SOURCE,
)

GRID_BANDS = ("annual_min", "annual_mid", "annual_max")


def measures_by_gender(employees: DataFrame) -> DataFrame:
    """Pay range and mean contract days per lower-cased sex, for the reports that show either."""
    days = F.avg(contract_days()).alias("avg_contract_days")
    sexes = [gender("sex").alias("gender")]
    return range_stats(employees, sexes, "pay_rate", mean_scale=2, others=[days])


def pay_by_gender(employees: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Minimum, mean (half-even at 2 decimals) and maximum pay per lower-cased sex."""
    if measures is None:
        measures = measures_by_gender(employees)
    return measures.select("gender", "min_pay", "avg_pay", "max_pay")


def tenure_by_department(
    employees: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Mean years served by leavers (rows with a termination date) per department.

    Ordered by the unrounded mean, longest first, null last; the mean is rounded half to even
    at two decimals after ordering. Whole days are averaged first and then divided, which is
    the same mean computed without summing fractional years.
    """
    means = (
        employees.where(F.col("termination_date").isNotNull())
        .groupBy("department")
        .agg((F.avg(contract_days()) / F.lit(float(days_per_year))).alias("_mean"))
    )
    return means.orderBy(
        F.col("_mean").desc_nulls_last(), F.col("department").asc_nulls_first()
    ).select("department", F.bround("_mean", 2).alias("avg_tenure_years"))


def hires_by_month(employees: DataFrame) -> DataFrame:
    """Hire counts by year and month, one column per month, newest year first."""
    table = month_pivot(employees, "hire_date", year_name="hire_year")
    return table.orderBy(F.col("hire_year").desc())


def active_by_seniority(employees: DataFrame, status: str = ACTIVE_STATUS) -> DataFrame:
    """Rows with exactly the active status, earliest hire first (undated rows first).

    The sort carries tie-breakers (employee number, stamp, then the row's position in the
    scan): many rows sharing one hire date (or no date), even exact copies of one row, can then
    be split across range partitions instead of landing in one task.
    """
    return (
        employees.where(F.col("status") == F.lit(status))
        .select(
            "employee_name",
            "hire_date",
            "employee_number",
            "exported_at",
            F.monotonically_increasing_id().alias("_row"),
        )
        .orderBy(
            F.col("hire_date").asc_nulls_first(),
            F.col("employee_number").asc(),
            F.col("exported_at").asc(),
            F.col("_row").asc(),
        )
        .select("employee_name", F.col("hire_date").alias("employed_since"))
    )


def hires_per_source(
    employees: DataFrame, exclude: Sequence[str] = (REFERRAL_SOURCE,)
) -> DataFrame:
    """Employee rows per source, leaving out null and the excluded source names."""
    return (
        employees.where(F.col("source").isNotNull() & ~F.col("source").isin(*exclude))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("hires"))
    )


def cost_per_hire(
    employees: DataFrame,
    costs: DataFrame,
    k: int = 3,
    exclude: Sequence[str] = (REFERRAL_SOURCE,),
) -> DataFrame:
    """Cost per hire for the k cost rows with the largest non-zero stored total.

    The k rows are chosen before matching hires, so a costly source with no hires uses up a
    slot. Being at most k rows, they are broadcast: employees are filtered to those sources
    by a hash semi-join at the scan, and only the surviving rows are counted and shuffled.
    """
    chosen = top_k(
        costs.where(F.col("total_cost").isNotNull() & (F.col("total_cost") != 0)).select(
            "source", "total_cost"
        ),
        k,
        [F.col("total_cost").desc(), F.col("source").asc()],
    )
    relevant = employees.join(F.broadcast(chosen.select("source")), "source", "left_semi")
    hires = hires_per_source(relevant, exclude)
    return chosen.join(F.broadcast(hires), "source").select(
        "source",
        "total_cost",
        "hires",
        (F.col("total_cost") / F.col("hires")).alias("cost_per_hire"),
    )


def contract_days_by_gender(employees: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Mean signed days from hire to termination per lower-cased sex; no leavers gives null."""
    if measures is None:
        measures = measures_by_gender(employees)
    return measures.select("gender", "avg_contract_days")


def exit_counts(employees: DataFrame, not_exits: Sequence[str] = NOT_AN_EXIT) -> DataFrame:
    """Rows per exit reason as stored, over rows that record an exit."""
    return (
        employees.where(F.col("exit_reason").isNotNull() & ~F.col("exit_reason").isin(*not_exits))
        .groupBy("exit_reason")
        .agg(F.count(F.lit(1)).alias("exits"))
    )


def exit_reason_share(employees: DataFrame) -> DataFrame:
    """Exits per reason, their share of all exits (half-even, 2 decimals) and a % label."""
    shares = share_of_total(exit_counts(employees), "exits", "pct", scale=2)
    return shares.withColumn("pct_label", pct_label("pct"))


def performance_by_department(employees: DataFrame) -> DataFrame:
    """Mean performance score per department, best first; unscored labels are skipped."""
    return (
        employees.groupBy("department")
        .agg(F.avg(performance_score("performance")).alias("avg_score"))
        .orderBy(F.col("avg_score").desc_nulls_last(), F.col("department").asc_nulls_first())
    )


def quarterly_costs(costs: DataFrame) -> DataFrame:
    """Spend per cost row summed into calendar quarters; a null month voids its quarter."""
    quarters = {}
    for q in range(4):
        months = [F.col(m).cast("bigint") for m in MONTHS[3 * q : 3 * q + 3]]
        quarters[f"q{q + 1}"] = months[0] + months[1] + months[2]
    return costs.select("source", *[v.alias(k) for k, v in quarters.items()])


def pay_by_position(employees: DataFrame) -> DataFrame:
    """Pay range (unrounded mean) and paid headcount per position as stored."""
    return range_stats(employees, ["position"], "pay_rate", count_values="paid_employees")


def pay_vs_salary_grid(
    employees: DataFrame, grid: DataFrame, measures: DataFrame | None = None
) -> DataFrame:
    """Pay range per position beside each of that position's annual grid bands.

    Employees are aggregated per position before the join (one row per position), so the
    join handles positions, not employee rows; Spark picks the join strategy from the sizes.
    """
    if measures is None:
        measures = pay_by_position(employees)
    bands = grid.select("position", *GRID_BANDS)
    return measures.join(bands, "position").select(
        "position", "min_pay", "avg_pay", "max_pay", *GRID_BANDS
    )


def positions_off_grid(
    employees: DataFrame, grid: DataFrame, measures: DataFrame | None = None
) -> DataFrame:
    """Pay range and paid headcount for positions with no grid row (null position included).

    The anti-join key is the group key, so the aggregate runs first and the join only sees
    one row per position.
    """
    if measures is None:
        measures = pay_by_position(employees)
    return measures.join(grid.select("position"), "position", "left_anti")


def pay_for_cohort(employees: DataFrame, sex_value: str = "Female") -> DataFrame:
    """Ungrouped pay range over the rows whose sex equals the value exactly (one row)."""
    return range_stats(employees.where(F.col("sex") == F.lit(sex_value)), [], "pay_rate")


def hires_by_month_long(employees: DataFrame, labels: Sequence[str] = MONTH_LABELS) -> DataFrame:
    """Hire counts per (year, month) with month names, newest first."""
    month = F.month("hire_date")
    counts = (
        employees.where(F.col("hire_date").isNotNull())
        .groupBy(F.year("hire_date").alias("hire_year"), month.alias("_month"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    names = F.array(*[F.lit(x) for x in labels])
    return counts.orderBy(F.col("hire_year").desc(), F.col("_month").desc()).select(
        "hire_year", F.element_at(names, F.col("_month")).alias("month_name"), "hires"
    )


def top_hiring_sources(
    employees: DataFrame, k: int = 3, exclude: Sequence[str] = (REFERRAL_SOURCE,)
) -> DataFrame:
    """The k sources with the most hires, excluded sources and null left out."""
    return top_k(
        hires_per_source(employees, exclude), k, [F.col("hires").desc(), F.col("source").asc()]
    )


def cost_per_hire_all(
    employees: DataFrame, costs: DataFrame, exclude: Sequence[str] = (REFERRAL_SOURCE,)
) -> DataFrame:
    """Cost per hire for every cost row whose source has hires, zero-spend rows included."""
    hires = hires_per_source(employees, exclude)
    return costs.select("source", "total_cost").join(hires, "source").select(
        "source",
        "total_cost",
        "hires",
        (F.col("total_cost") / F.col("hires")).alias("cost_per_hire"),
    )


def contract_days_by_raw_sex(employees: DataFrame) -> DataFrame:
    """Mean signed contract days per sex value exactly as stored."""
    return employees.groupBy("sex").agg(F.avg(contract_days()).alias("avg_contract_days"))


def exit_reason_pct_text(employees: DataFrame) -> DataFrame:
    """Exits per reason with the unrounded share written as text: '33.333333333333336 Pct'."""
    shares = share_of_total(exit_counts(employees), "exits", "_pct", scale=None)
    return shares.select("exit_reason", "exits", pct_text("_pct").alias("pct_text"))


def position_pay_headcount(employees: DataFrame) -> DataFrame:
    """Pay range, paid count and row count for every position, in one aggregate."""
    return range_stats(
        employees, ["position"], "pay_rate", count_values="paid_employees", count_rows="employees"
    )


def pay_spread_by_sex(
    employees: DataFrame, categories: Sequence[str] = ("Female", "Male")
) -> DataFrame:
    """Each row's pay spread into one column per listed sex value (see spread_by_category)."""
    base = employees.select("employee_number", "exported_at", "sex", "pay_rate")
    return spread_by_category(base, "sex", categories, "pay_rate")


# The eleven reports of the suite, in their customary order, with the inputs each needs.
SUITE = (
    ("pay_by_gender", pay_by_gender, ("employees",)),
    ("tenure_by_department", tenure_by_department, ("employees",)),
    ("hires_by_month", hires_by_month, ("employees",)),
    ("active_by_seniority", active_by_seniority, ("employees",)),
    ("cost_per_hire", cost_per_hire, ("employees", "recruiting_costs")),
    ("contract_days_by_gender", contract_days_by_gender, ("employees",)),
    ("exit_reason_share", exit_reason_share, ("employees",)),
    ("performance_by_department", performance_by_department, ("employees",)),
    ("quarterly_costs", quarterly_costs, ("recruiting_costs",)),
    ("pay_vs_salary_grid", pay_vs_salary_grid, ("employees", "salary_grid")),
    ("positions_off_grid", positions_off_grid, ("employees", "salary_grid")),
)

# Aggregates of the employees, and the reports of the suite that start from them.
MEASURES = (
    (measures_by_gender, ("pay_by_gender", "contract_days_by_gender")),
    (pay_by_position, ("pay_vs_salary_grid", "positions_off_grid")),
)


def pay_within_band(employees: DataFrame, grid: DataFrame) -> DataFrame:
    """Per grid row, how many paid employee rows of its position sit below, within and above
    its hourly band (position matched exactly; all statuses and repeats counted).

    Employee rows meet the small grid where they are read and are counted per band row there, so
    only those counts move. A grid position with two band rows gives two output rows. A null bound
    counts no row on its side, and `within_band` needs both bounds.
    """
    pay = F.col("pay_rate")
    bands = grid.select(
        F.monotonically_increasing_id().alias("_band"), "position", "hourly_min", "hourly_max"
    )
    low, high = F.col("hourly_min"), F.col("hourly_max")
    counted = (
        employees.where(pay.isNotNull())
        .select("position", "pay_rate")
        .join(bands, "position")
        .groupBy("_band")
        .agg(
            F.count(F.lit(1)).alias("paid_employees"),
            F.count_if(pay < low).alias("below_band"),
            F.count_if((pay >= low) & (pay <= high)).alias("within_band"),
            F.count_if(pay > high).alias("above_band"),
        )
    )
    return bands.join(counted, "_band", "left").drop("_band").fillna(
        0, subset=["paid_employees", "below_band", "within_band", "above_band"]
    )


def turnover_by_year(roster: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per department and calendar year: headcount at the start and end of the year, leavers
    in the year, and turnover = leavers / mean of the two headcounts.

    Takes one typed row per employee (the current roster). An employee counts at a year's
    start when hired before January 1 and not terminated before it, at its end when hired by
    December 31 and not terminated by then. A department has a row for each year in which it had
    staff or hired, up to the year of `as_of` (by default the latest hire); of later years, only
    those in which anyone at all was hired or left. Hires and exits are counted per department and
    year, and headcounts are running sums over those few counts.
    """
    hire, term = F.col("hire_date"), F.col("termination_date")
    # A termination before the hire date is an exit in that year but never was headcount.
    stays = F.when(term < hire, 0).otherwise(1)
    leaves = F.year(term) >= F.year(hire)

    def event(year, hired, change, left):
        return F.struct(
            year.alias("year"), hired.alias("hired"), change.alias("change"), left.alias("left")
        )

    hired = event(F.year(hire), F.lit(1), stays, F.lit(0))
    left = F.when(leaves, event(F.year(term), F.lit(0), -stays, F.lit(1)))
    counts = (
        roster.where(hire.isNotNull())
        .select("department", F.explode(F.array(hired, left)).alias("e"))
        .where("e is not null")
        .groupBy("department", "e.year")
        .agg(*[F.sum(f"e.{c}").alias(c) for c in ("hired", "change", "left")])
    )
    first = F.min("year")
    last = F.max(F.when(F.col("hired") > 0, F.col("year"))) if as_of is None else F.year(as_of)
    every = F.sequence(first, F.greatest(first, last))
    years = counts.select(F.array_union(F.collect_set("year"), every)).scalar()
    quiet = counts.select("department").distinct().select(
        "department", F.explode(years).alias("year"), *[F.lit(0).alias(c) for c in ("hired", "change", "left")]
    )
    so_far = Window.partitionBy("department").orderBy("year")
    per_year = (
        counts.unionByName(quiet)
        .groupBy("department", "year")
        .agg(*[F.sum(c).alias(c) for c in ("hired", "change", "left")])
        .withColumn("headcount_end", F.sum("change").over(so_far))
        .withColumn("headcount_start", F.col("headcount_end") - F.col("change"))
        .where("headcount_start > 0 or hired > 0")
    )
    mean_headcount = (F.col("headcount_start") + F.col("headcount_end")) / F.lit(2.0)
    return per_year.select(
        "department",
        F.col("year").alias("calendar_year"),
        "headcount_start",
        "headcount_end",
        F.col("left").alias("leavers"),
        F.when(mean_headcount > 0, F.col("left") / mean_headcount).alias("turnover"),
    )


def pay_gap_by_position(employees: DataFrame) -> DataFrame:
    """Per position: paid rows and mean pay for women and for men, and the gap
    (men's mean - women's mean) / men's mean.

    Gender is `lower(sex)` as in the other reports, so only 'female' and 'male' count here;
    the gap is null unless both have paid rows. One aggregate per position, combined
    map-side.
    """
    g, pay = gender("sex"), F.col("pay_rate")

    def of(label):
        return F.when(g == F.lit(label), pay)

    per_position = employees.groupBy("position").agg(
        F.count(of("female")).alias("female_paid"),
        F.avg(of("female")).alias("female_avg_pay"),
        F.count(of("male")).alias("male_paid"),
        F.avg(of("male")).alias("male_avg_pay"),
    )
    male, female = F.col("male_avg_pay"), F.col("female_avg_pay")
    return per_position.withColumn("pay_gap", F.when(male != 0, (male - female) / male))


def span_of_control(roster: DataFrame, status: str = ACTIVE_STATUS) -> DataFrame:
    """Per manager on the roster: active direct reports and the departments they sit in.

    Takes one row per employee (the current roster). Managers are matched by name as stored;
    rows without a manager are left out.
    """
    return (
        roster.where((F.col("status") == F.lit(status)) & F.col("manager_name").isNotNull())
        .groupBy("manager_name")
        .agg(
            F.count(F.lit(1)).alias("direct_reports"),
            F.count_distinct("department").alias("departments"),
        )
    )


# Output column and quantile of the tenure distribution.
TENURE_QUANTILES = (
    ("tenure_p25", 0.25),
    ("tenure_median", 0.5),
    ("tenure_p75", 0.75),
    ("tenure_p90", 0.9),
)


def tenure_distribution(
    roster: DataFrame,
    as_of: Column,
    status: str = ACTIVE_STATUS,
    accuracy: int = 10_000,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Per department: active employees hired by `as_of`, and quantiles of their tenure in
    years at `as_of` (25th, 50th, 75th and 90th percentile).

    Takes one typed row per employee (the current roster). Quantiles come from Spark's
    mergeable percentile sketch, combined map-side like any other aggregate; each returned
    value is a tenure present in the group whose rank is within 1/`accuracy` of the group
    size of the exact rank.
    """
    years = F.datediff(as_of, F.col("hire_date")) / F.lit(float(days_per_year))
    staff = roster.where(
        (F.col("status") == F.lit(status)) & F.col("hire_date").isNotNull()
    ).select("department", years.alias("_years")).where(F.col("_years") >= 0)
    sketch = F.percentile_approx("_years", [q for _, q in TENURE_QUANTILES], accuracy)
    per_department = staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("active_employees"), sketch.alias("_q")
    )
    return per_department.select(
        "department",
        "active_employees",
        *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(TENURE_QUANTILES)],
    )


def exit_reason_share_folded(
    employees: DataFrame, not_exits: Sequence[str] = NOT_AN_EXIT
) -> DataFrame:
    """Exit counts and shares with reasons compared after folding case and trimming spaces.

    Exits are chosen exactly as in `exit_reason_share` (on the stored text); only the grouping
    folds, so 'Career change' and 'career change ' count together as 'career change'.
    """
    reason = F.col("exit_reason")
    counts = (
        employees.where(reason.isNotNull() & ~reason.isin(*not_exits))
        .groupBy(F.lower(F.trim(reason)).alias("exit_reason"))
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    shares = share_of_total(counts, "exits", "pct", scale=2)
    return shares.withColumn("pct_label", pct_label("pct"))


def hire_retention_by_source(
    roster: DataFrame, as_of: Column, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Per recruiting source and hire year: hires, and the share still employed after a year.

    Takes one typed row per employee (the current roster). Only hires at least a year before
    `as_of` can be judged; of these, the retained have no termination date or one at least a year
    after the hire. The rate is null where no hire can be judged yet.
    """
    hire = F.col("hire_date")
    measured = F.datediff(as_of, hire) >= days_per_year
    served = contract_days() >= days_per_year
    retained = measured & (F.col("termination_date").isNull() | served)
    return (
        roster.where(hire.isNotNull())
        .groupBy("source", F.year(hire).alias("hire_year"))
        .agg(
            F.count(F.lit(1)).alias("hires"),
            F.count_if(measured).alias("measured"),
            F.count_if(retained).alias("retained"),
        )
        .withColumn(
            "retention_rate",
            F.when(F.col("measured") > 0, F.col("retained") / F.col("measured")),
        )
    )


def tenure_survival_by_department(roster: DataFrame, latest_export: Column) -> DataFrame:
    """Share of hires still employed after each length of service (Kaplan-Meier estimate).

    Takes one typed row per employee (the current roster) and the date of the latest export. Staff
    who have not left by then count with the tenure they have so far. Per department and tenure in
    days at which someone left: leavers, at_risk (employees with at least that tenure), and
    survival. People hired later, or terminated before their hire date, are left out.
    """
    hire, term = F.col("hire_date"), F.col("termination_date")
    left = F.coalesce(term <= latest_export, F.lit(False))
    tenures = (
        roster.where((hire <= latest_export) & (term.isNull() | (term >= hire)))
        .select(
            "department",
            F.datediff(F.when(left, term).otherwise(latest_export), hire).alias("tenure_days"),
            left.alias("left"),
        )
        .groupBy("department", "tenure_days")
        .agg(F.count_if("left").alias("leavers"), F.count("*").alias("n"))
    )
    # At most one row per department and day of tenure is left for the windows.
    longest_first = Window.partitionBy("department").orderBy(F.desc("tenure_days"))
    shortest_first = Window.partitionBy("department").orderBy("tenure_days")
    stayed = 1 - F.col("leavers") / F.col("at_risk")
    return (
        tenures.withColumn("at_risk", F.sum("n").over(longest_first))
        .where("leavers > 0")
        .withColumn("survival", F.product(stayed).over(shortest_first))
        .select("department", "tenure_days", "leavers", "at_risk", "survival")
    )


def shareable_roster(roster: DataFrame, k: int = 5) -> DataFrame:
    """Pay and performance by broad traits, without anyone who shares them with fewer than k - 1.

    Takes one typed row per employee (the current roster). Traits are state, department, gender and
    decade of birth; null is a trait like any other. One row per published employee.
    """
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    people = roster.select(
        F.struct("state", "department", gender("sex").alias("gender"), decade.alias("birth_decade")).alias("traits"),
        "pay_rate",
        "performance",
    )
    common = people.groupBy("traits").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    return people.join(common.select("traits"), "traits", "left_semi").select(
        "traits.*", "pay_rate", "performance"
    )
