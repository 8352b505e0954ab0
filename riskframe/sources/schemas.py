"""Schemas for the lender's tables. A ``!`` marks a non-nullable column."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "tinyint": ByteType(),
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _parse_schema(columns: str) -> StructType:
    pairs = (column.split() for column in columns.split(","))
    return StructType(
        [
            StructField(name, _TYPES[dtype.rstrip("!")], "!" not in dtype)
            for name, dtype in pairs
        ]
    )


APPLICATION_TRAIN = _parse_schema("""
    sk_id_curr bigint!, target tinyint!, name_contract_type string, code_gender string, flag_own_car string,
    flag_own_realty string, cnt_children int!, amt_income_total float, amt_credit float, amt_annuity float,
    amt_goods_price float, name_type_suite string, name_income_type string, name_education_type string,
    name_family_status string, name_housing_type string, region_population_relative float, days_birth int!,
    days_employed int!, days_registration float, days_id_publish int!, own_car_age float, flag_mobil int!,
    flag_emp_phone int!, flag_work_phone int!, flag_cont_mobile int!, flag_phone int!, flag_email int!,
    occupation_type string, cnt_fam_members float, region_rating_client int!,
    region_rating_client_w_city int!, weekday_appr_process_start string, hour_appr_process_start int!,
    reg_region_not_live_region int!, reg_region_not_work_region int!, live_region_not_work_region int!,
    reg_city_not_live_city int!, reg_city_not_work_city int!, live_city_not_work_city int!,
    organization_type string, ext_source_1 float, ext_source_2 float, ext_source_3 float,
    years_build_avg float, livingarea_avg float, livingarea_medi float, totalarea_mode float,
    fondkapremont_mode string, housetype_mode string, wallsmaterial_mode string, emergencystate_mode string,
    days_last_phone_change float, flag_document_2 int!, flag_document_3 int!, flag_document_4 int!,
    flag_document_5 int!, flag_document_6 int!, flag_document_7 int!, flag_document_8 int!,
    flag_document_9 int!, flag_document_10 int!, flag_document_11 int!, flag_document_12 int!,
    flag_document_13 int!, flag_document_14 int!, flag_document_15 int!, flag_document_16 int!,
    flag_document_17 int!, flag_document_18 int!, flag_document_19 int!, flag_document_20 int!,
    flag_document_21 int!, amt_req_credit_bureau_mon float, amt_req_credit_bureau_qrt float,
    amt_req_credit_bureau_year float
""")

APPLICATION_TEST = StructType(
    [field for field in APPLICATION_TRAIN if field.name != "target"]
)

BUREAU = _parse_schema("""
    sk_id_bureau bigint!, sk_id_curr bigint!, credit_active string, credit_currency string,
    days_credit int!, credit_day_overdue int!, days_credit_enddate float, days_enddate_fact float,
    amt_credit_max_overdue float, cnt_credit_prolong int!, amt_credit_sum float, amt_credit_sum_debt float,
    amt_credit_sum_limit float, amt_credit_sum_overdue float, credit_type string, days_credit_update int!,
    amt_annuity float
""")

BUREAU_BALANCE = _parse_schema("""
    sk_id_bureau bigint!, months_balance smallint!, status string
""")

PREVIOUS_APPLICATION = _parse_schema("""
    sk_id_prev bigint!, sk_id_curr bigint!, name_contract_type string, amt_annuity float,
    amt_application float, amt_credit float, amt_down_payment float, amt_goods_price float,
    weekday_appr_process_start string, hour_appr_process_start tinyint!, flag_last_appl_per_contract string,
    nflag_last_appl_in_day tinyint!, rate_down_payment float, rate_interest_primary float,
    rate_interest_privileged float, name_cash_loan_purpose string, name_contract_status string,
    days_decision smallint!, name_payment_type string, code_reject_reason string, name_type_suite string,
    name_client_type string, name_goods_category string, name_portfolio string, name_product_type string,
    channel_type string, sellerplace_area smallint!, name_seller_industry string, cnt_payment float,
    name_yield_group string, product_combination string, days_first_drawing float, days_first_due float,
    days_last_due_1st_version float, days_last_due float, days_termination float,
    nflag_insured_on_approval float
""")

INSTALLMENTS_PAYMENTS = _parse_schema("""
    sk_id_prev bigint!, sk_id_curr bigint!, num_instalment_version float, num_instalment_number float,
    days_instalment float, days_entry_payment float, amt_instalment float, amt_payment float
""")

POS_CASH_BALANCE = _parse_schema("""
    sk_id_prev bigint!, sk_id_curr bigint!, months_balance int!, cnt_instalment double,
    cnt_instalment_future double, amt_payment_current double, name_contract_status string, sk_dpd int
""")

CREDIT_CARD_BALANCE = _parse_schema("""
    sk_id_prev bigint!, sk_id_curr bigint!, months_balance int!, amt_balance double,
    amt_credit_limit_actual double, amt_drawings_current double, cnt_drawings_current int,
    amt_payment_current double, name_contract_status string, sk_dpd int
""")

SCORES = _parse_schema("""
    sk_id_curr bigint!, model_name string!, score double
""")

SCORE_LOG = _parse_schema("""
    event_id bigint!, sk_id_curr bigint!, model_name string!, score double, scored_at timestamp!,
    logged_at timestamp!
""")

CSV_LINES = _parse_schema("""
    file_name string!, line_no int!, feed_name string!, written_at timestamp!, line_text string!
""")

RAW_TABLES = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "pos_cash_balance": POS_CASH_BALANCE,
    "credit_card_balance": CREDIT_CARD_BALANCE,
}

TABLES = {
    **RAW_TABLES,
    "train_scores": SCORES,
    "test_scores": SCORES,
    "score_log": SCORE_LOG,
    "csv_lines": CSV_LINES,
}
