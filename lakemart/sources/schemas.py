"""Declared schemas for the raw tables.

An explicit schema avoids a schema inference job and keeps ``dt`` and ``hour`` as strings. Partition type inference
would convert hour ``04`` to 4 and fail to parse the archive partition as a date.
"""

# CDC metadata columns added to every change record, and the partition columns for its UTC landing hour.
CHANGE_ENVELOPE_DDL = (
    "__ts_ms bigint, __file string, __pos string, __deleted string, __table string"
)
LANDING_HOUR_DDL = "dt string, hour string"

_PASSENGER_DDL = """
    take_order int, avg_score double, balance decimal(18,2), city_id bigint, country_code string, inviter_id bigint,
    language string, register_time bigint, login_time bigint, updated_at string"""

_PAYMENT_ORDER_DDL = """
    order_no string, user_id bigint, service_type string, order_status string, actual_pay_amount bigint,
    country_code string"""

LEDGER_ROW_DDL = f"id bigint, {_PAYMENT_ORDER_DDL}, create_time bigint"

RAW_SCHEMAS = {
    "ride_orders": """
        order_id bigint, passenger_id bigint, driver_id bigint, city_id bigint, product_id int, driver_serv_type int,
        status int, cancel_role int, pay_status int, pay_mode int, distance bigint, price decimal(18,2),
        driver_price decimal(18,2), tip decimal(18,2), surcharge decimal(18,2), pax_insurance_price decimal(18,2),
        create_time bigint, take_time bigint, wait_time bigint, pickup_time bigint, arrive_time bigint,
        finish_time bigint, cancel_time bigint, country_code string, dt string""",
    "ride_payments": """
        order_id bigint, driver_id bigint, kind string, amount decimal(18,2), coupon_amount decimal(18,2),
        create_time bigint""",
    "ride_events": """
        order_id bigint, driver_id bigint, event_name string, event_time timestamp_ntz, distance bigint, score int,
        dt string""",
    "driver_changes": f"""
        id bigint, serv_mode int, serv_status int, order_rate double, is_bind int, city_id bigint,
        country_code string, language string, register_time bigint, login_time bigint, first_bind_time bigint,
        end_service_time bigint, last_online_time bigint, last_offline_time bigint, updated_at string,
        {CHANGE_ENVELOPE_DDL}, {LANDING_HOUR_DDL}""",
    "passenger_changes": f"id bigint, {_PASSENGER_DDL}, {CHANGE_ENVELOPE_DDL}, {LANDING_HOUR_DDL}",
    "passenger_snapshots": f"passenger_id bigint, {_PASSENGER_DDL}, dt string",
    "wallet_orders": f"{_PAYMENT_ORDER_DDL}, create_time string, update_time string, dt string",
    "wallet_changes": f"{LEDGER_ROW_DDL}, {CHANGE_ENVELOPE_DDL}, {LANDING_HOUR_DDL}",
    "loan_orders": """
        order_id string, business string, borrower_id bigint, user_id bigint, order_status int, terms bigint,
        apply_amount bigint, loan_amount bigint, kyc_level int, working_years int, annual_income bigint,
        cell_phone string,
        vehicle struct<
            vehicle_type: int, brand_id: bigint, model_id: bigint, kilometers: bigint, vehicle_valuation: bigint>,
        related struct<
            cln_relation: int, cln_cell_phone: string, w1_relation: int, w1_cell_phone: string,
            w1_annual_income: bigint, w2_relation: int, w2_cell_phone: string, w2_annual_income: bigint>,
        create_time timestamp_ntz, update_time timestamp_ntz, pay_time timestamp_ntz""",
    "loan_audits": """
        id bigint, order_id string, audit_type int, status int, audit_mon bigint, audit_content string,
        creator_id bigint, create_time timestamp_ntz, update_time string, remark string""",
    "loan_repayments": """
        id bigint, order_id string, user_id bigint, pay_id string, current_period int, repayment_time date,
        real_repayment_time date, due_capital_amount bigint, due_interest_amount bigint, status int""",
    "client_logs": f"log_time string, message string, {LANDING_HOUR_DDL}",
    "driver_tariffs": """
        id bigint, driver_id bigint, valid_from date, daily_fee decimal(18,2), phone_price decimal(18,2),
        phone_start date, phone_days int""",
    "driver_repayments": "id bigint, driver_id bigint, amount decimal(18,2), pay_date date, dt string",
    "ride_reviews": "id bigint, order_id bigint, verdict string, review_time timestamp_ntz",
}
