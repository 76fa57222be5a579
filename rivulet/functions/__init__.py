"""Column expressions shared by the jobs: time parsing, flags, scorecards, payloads."""

from rivulet.functions.payloads import (decode_value, encode_json, encode_survey_row,
                                        parse_object, survey_fields, typed_field)
from rivulet.functions.scoring import (FLAGSHIP_COHORT, RISK_SCORECARD, Rule, Scorecard,
                                       category_weight, cohort_filter, flag_weight, scale_round,
                                       to_flag)
from rivulet.functions.times import (add_interval, hours_between, invalid_survey_time,
                                     invalid_time_text, iso_text, iso_time, minutes_between,
                                     ntz_from_micros, ntz_micros,
                                     strict_iso_time, survey_date, survey_time)

__all__ = [
    "decode_value", "encode_json", "encode_survey_row", "parse_object", "survey_fields",
    "typed_field", "FLAGSHIP_COHORT", "RISK_SCORECARD", "Rule", "Scorecard",
    "category_weight", "cohort_filter", "flag_weight", "scale_round", "to_flag",
    "add_interval", "hours_between", "invalid_survey_time", "invalid_time_text", "iso_text", "iso_time",
    "minutes_between", "ntz_from_micros", "ntz_micros", "strict_iso_time", "survey_date",
    "survey_time",
]
