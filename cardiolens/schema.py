"""Layout of the health-survey tables and the roles of their columns.

The survey record has an id, 40 answer fields and two dates.  The study models
28 categorical answers and five numeric ones, predicts ``had_heart_attack``
and leaves six answers out of the model.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "response_id"
LABEL = "had_heart_attack"
POSITIVE_LABEL = "Yes"

# The 40 answer fields in the order of the delivered record (and of the intake CSV header).
ANSWER_FIELDS = [
    "state", "sex", "general_health", "physical_health_days", "mental_health_days",
    "last_checkup_time", "physical_activities", "sleep_hours", "removed_teeth",
    "had_heart_attack", "had_angina", "had_stroke", "had_asthma", "had_skin_cancer",
    "had_copd", "had_depressive_disorder", "had_kidney_disease", "had_arthritis",
    "had_diabetes", "deaf_or_hard_of_hearing", "blind_or_vision_difficulty",
    "difficulty_concentrating", "difficulty_walking", "difficulty_dressing_bathing",
    "difficulty_errands", "smoker_status", "e_cigarette_usage", "chest_scan",
    "race_ethnicity_category", "age_category", "height_in_meters", "weight_in_kilograms",
    "bmi", "alcohol_drinkers", "hiv_testing", "flu_vax_last12", "pneumo_vax_ever",
    "tetanus_last10_tdap", "high_risk_last_year", "covid_pos",
]

# Answer fields that hold numbers (doubles); all others are text.
NUMERIC_FIELDS = [
    "physical_health_days", "mental_health_days", "sleep_hours",
    "height_in_meters", "weight_in_kilograms", "bmi",
]

DATE_FIELDS = ["interview_date", "received_ts"]

SURVEY_COLUMNS = [KEY] + ANSWER_FIELDS + DATE_FIELDS

# The six answers the study does not model.
UNUSED_FIELDS = [
    "state", "weight_in_kilograms", "removed_teeth",
    "flu_vax_last12", "pneumo_vax_ever", "tetanus_last10_tdap",
]

# Numeric model inputs, in schema order once the unused fields are gone.
NUMERIC_FEATURES = [c for c in NUMERIC_FIELDS if c not in UNUSED_FIELDS]

# The 28 categorical model inputs, in the study's list order.
CATEGORICAL_FEATURES = [
    "sex", "general_health", "physical_activities", "had_angina", "had_stroke",
    "had_asthma", "had_skin_cancer", "had_copd", "had_depressive_disorder",
    "had_kidney_disease", "had_arthritis", "had_diabetes", "deaf_or_hard_of_hearing",
    "blind_or_vision_difficulty", "difficulty_concentrating", "difficulty_walking",
    "difficulty_dressing_bathing", "difficulty_errands", "smoker_status",
    "e_cigarette_usage", "race_ethnicity_category", "age_category", "alcohol_drinkers",
    "covid_pos", "last_checkup_time", "chest_scan", "hiv_testing", "high_risk_last_year",
]

CODE_COLUMNS = [f"{c}_index" for c in CATEGORICAL_FEATURES]
SCALED_COLUMNS = [f"scaled_{c}" for c in NUMERIC_FEATURES]

# Header names of the intake CSV files: the id, then the 40 answer fields in CamelCase.
INTAKE_HEADER = [
    "ResponseId", "State", "Sex", "GeneralHealth", "PhysicalHealthDays", "MentalHealthDays",
    "LastCheckupTime", "PhysicalActivities", "SleepHours", "RemovedTeeth", "HadHeartAttack",
    "HadAngina", "HadStroke", "HadAsthma", "HadSkinCancer", "HadCOPD",
    "HadDepressiveDisorder", "HadKidneyDisease", "HadArthritis", "HadDiabetes",
    "DeafOrHardOfHearing", "BlindOrVisionDifficulty", "DifficultyConcentrating",
    "DifficultyWalking", "DifficultyDressingBathing", "DifficultyErrands", "SmokerStatus",
    "ECigaretteUsage", "ChestScan", "RaceEthnicityCategory", "AgeCategory", "HeightInMeters",
    "WeightInKilograms", "BMI", "AlcoholDrinkers", "HIVTesting", "FluVaxLast12",
    "PneumoVaxEver", "TetanusLast10Tdap", "HighRiskLastYear", "CovidPos",
]


def survey_schema() -> T.StructType:
    """Spark schema of a delivered survey record."""
    fields = [T.StructField(KEY, T.LongType())]
    for name in ANSWER_FIELDS:
        kind = T.DoubleType() if name in NUMERIC_FIELDS else T.StringType()
        fields.append(T.StructField(name, kind))
    fields.append(T.StructField("interview_date", T.DateType()))
    fields.append(T.StructField("received_ts", T.TimestampNTZType()))
    return T.StructType(fields)


def intake_record_schema() -> T.StructType:
    """Spark schema of a parsed intake line: its file and line, then the record without dates."""
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
              T.StructField(KEY, T.LongType())]
    for name in ANSWER_FIELDS:
        kind = T.DoubleType() if name in NUMERIC_FIELDS else T.StringType()
        fields.append(T.StructField(name, kind))
    return T.StructType(fields)
