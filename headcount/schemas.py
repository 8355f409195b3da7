"""Table layouts, column lists and the fixed value lists the reports depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw employee export: every value is text except the id and the export stamp.
RAW_EMPLOYEE_COLUMNS = (
    "employee_number",
    "employee_name",
    "state",
    "zip",
    "birth_date",
    "age",
    "sex",
    "marital_status",
    "citizenship",
    "hispanic_latino",
    "race",
    "hire_date",
    "termination_date",
    "exit_reason",
    "status",
    "department",
    "position",
    "pay_rate",
    "manager_name",
    "source",
    "performance",
    "exported_at",
)

RAW_EMPLOYEES = T.StructType(
    [
        T.StructField(
            name,
            T.LongType()
            if name == "employee_number"
            else T.TimestampNTZType()
            if name == "exported_at"
            else T.StringType(),
            True,
        )
        for name in RAW_EMPLOYEE_COLUMNS
    ]
)

# Columns that the typed load converts, and their target types.
DATE_COLUMNS = ("birth_date", "hire_date", "termination_date")
WHOLE_NUMBER_COLUMNS = ("zip", "age")
DECIMAL_COLUMNS = ("pay_rate",)

_TYPED_OVERRIDES = {
    **{c: T.DateType() for c in DATE_COLUMNS},
    **{c: T.IntegerType() for c in WHOLE_NUMBER_COLUMNS},
    **{c: T.DoubleType() for c in DECIMAL_COLUMNS},
}

TYPED_EMPLOYEES = T.StructType(
    [
        T.StructField(f.name, _TYPED_OVERRIDES.get(f.name, f.dataType), True)
        for f in RAW_EMPLOYEES.fields
    ]
)

# Every employee column except the key and the stamp: the content that defines a version.
EMPLOYEE_PAYLOAD_COLUMNS = tuple(
    c for c in RAW_EMPLOYEE_COLUMNS if c not in ("employee_number", "exported_at")
)

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

RECRUITING_COSTS = T.StructType(
    [T.StructField("source", T.StringType(), True)]
    + [T.StructField(m, T.IntegerType(), True) for m in MONTHS]
    + [T.StructField("total_cost", T.IntegerType(), True)]
)

SALARY_GRID = T.StructType(
    [
        T.StructField("position", T.StringType(), True),
        T.StructField("annual_min", T.LongType(), True),
        T.StructField("annual_mid", T.LongType(), True),
        T.StructField("annual_max", T.LongType(), True),
        T.StructField("hourly_min", T.DoubleType(), True),
        T.StructField("hourly_mid", T.DoubleType(), True),
        T.StructField("hourly_max", T.DoubleType(), True),
    ]
)

# Headers of the delimited exports, mapped to our column names. The employee export uses
# camelCase (including the misspelt status header); the cost sheet and the grid use
# capitalised words. CSV headers are matched case-insensitively against these keys.
EMPLOYEE_CSV_HEADERS = {
    "employeeName": "employee_name",
    "employeeNumber": "employee_number",
    "state": "state",
    "zip": "zip",
    "dob": "birth_date",
    "age": "age",
    "sex": "sex",
    "maritalDesc": "marital_status",
    "citizenDesc": "citizenship",
    "hispanicLatino": "hispanic_latino",
    "raceDesc": "race",
    "dateOfHire": "hire_date",
    "dateOfTermination": "termination_date",
    "reasonForTerm": "exit_reason",
    "employementStatus": "status",
    "department": "department",
    "position": "position",
    "payRate": "pay_rate",
    "managerName": "manager_name",
    "employeeSource": "source",
    "performanceScore": "performance",
}

RECRUITING_COST_CSV_HEADERS = {
    "employmentSource": "source",
    "January": "january",
    "February": "february",
    "March": "march",
    "April": "april",
    "May": "may",
    "June": "june",
    "July": "july",
    "August": "august",
    "September": "september",
    "October": "october",
    "November": "november",
    "December": "december",
    "Total": "total_cost",
}

SALARY_GRID_CSV_HEADERS = {
    "Position": "position",
    "Min": "annual_min",
    "Mid": "annual_mid",
    "Max": "annual_max",
    "Min_H": "hourly_min",
    "Mid_H": "hourly_mid",
    "Max_H": "hourly_max",
}

# Month labels of the long-form hire report, January to December, in Portuguese.
MONTH_LABELS = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Performance rating to score, best to worst. Labels outside this scale have no score.
PERFORMANCE_SCALE = {
    "Exceptional": 6,
    "Exceeds": 5,
    "Fully Meets": 4,
    "90-day meets": 3,
    "Needs Improvement": 2,
    "N/A- too early to review": 1,
    "PIP": 0,
}

# Exit reasons that mean the person has not left.
NOT_AN_EXIT = ("N/A - still employed", "N/A - Has not started yet")

ACTIVE_STATUS = "Active"
REFERRAL_SOURCE = "Employee Referral"
DAYS_PER_YEAR = 365
HOURS_PER_YEAR = 2080
