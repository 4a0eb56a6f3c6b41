"""Schemas and key columns of the input tables. Usage is in kWh and hourly prices are per MWh."""

MONEY = "decimal(19,4)"

SCHEMAS: dict[str, dict[str, str]] = {
    "accounts": {
        "account_id": "string",
        "account_name": "string",
        "agency_code": "string",
        "utility_id": "int",
        "zone_id": "bigint",
        "voltage_level": "int",
        "service_class": "string",
        "go_live_date": "date",
        "cancel_date": "date",
    },
    "meter_readings": {
        "account_id": "string",
        "meter_id": "bigint",
        "reading_date": "date",
        "reading_hour": "int",
        "usage_kwh": "double",
        "received_at": "timestamp_ntz",
    },
    "peaks": {
        "account_id": "string",
        "date_start": "date",
        "date_end": "date",
        "peak_date": "date",
        "peak_hour": "int",
        "peak_kw": "double",
        "import_id": "bigint",
    },
    "comparison_values": {
        "account_id": "string",
        "bill_month": "date",
        "original_usage_kwh": "double",
        "initial_energy_cost": MONEY,
    },
    "account_factors": {
        "account_id": "string",
        "bill_month": "date",
        "special_loss_factor": "double",
        "surcharge": "double",
    },
    "special_loss_records": {
        "account_id": "string",
        "valid_from": "date",
        "valid_to": "date",
        "loss_factor": "double",
    },
    "utility_monthly_rates": {
        "utility_id": "int",
        "bill_month": "date",
        "merchant_per_kwh": "double",
        "supply_adjustment_per_kwh": "double",
        "ancillary_per_kwh": "double",
        "capacity_per_kw": "double",
        "ufe_rate": "double",
    },
    "utility_hourly_rates": {
        "utility_id": "int",
        "zone_id": "bigint",
        "voltage_level": "int",
        "service_class": "string",
        "reading_date": "date",
        "reading_hour": "int",
        "rate_per_mwh": "double",
        "cost_factor": "double",
        "fee_per_kwh": "double",
    },
    "loss_factors": {
        "utility_id": "int",
        "voltage_level": "int",
        "bill_month": "date",
        "factor_kind": "string",
        "service_class": "string",
        "adjustment_factor": "double",
        "loss_percent": "double",
    },
    "day_ahead_prices": {
        "zone_id": "bigint",
        "reading_date": "date",
        "reading_hour": "int",
        "price_per_mwh": "double",
    },
    "subzone_prices": {
        "subzone_id": "bigint",
        "utility_id": "int",
        "zone_id": "bigint",
        "subzone_description": "string",
        "reading_date": "date",
        "reading_hour": "int",
        "price_per_mwh": "double",
        "ufe_mwh": "double",
    },
    "zones": {"zone_id": "bigint", "iso_zone": "string"},
    "market_bills": {
        "bill_type": "string",
        "bill_month": "date",
        "line_type": "string",
        "zone_id": "bigint",
        "zone_energy_bill": MONEY,
        "ancillary_pool": MONEY,
        "adjustment_pool": MONEY,
        "capacity_pool_1": MONEY,
        "capacity_pool_2": MONEY,
    },
}

# Schemas of the overrides an organisation may supply. ``account_id`` is optional in ``zone_totals``.
RECORD_SCHEMAS: dict[str, dict[str, str]] = {
    "active": {"account_id": "string", "bill_month": "date"},
    "capacity_fractions": {
        "account_id": "string",
        "bill_month": "date",
        "capacity_fraction": "double",
    },
    "special_losses": SCHEMAS["special_loss_records"],
    "zone_totals": {
        "utility_id": "int",
        "zone_id": "bigint",
        "reading_date": "date",
        "reading_hour": "int",
        "account_id": "string",
        "zone_total_kwh": "double",
        "ufe_mwh": "double",
    },
}

HOUR = ["reading_date", "reading_hour"]
METER = ["account_id", "meter_id"]
METER_DAY = [*METER, "reading_date"]
METER_HOUR = [*METER, *HOUR]
ACCOUNT_DAY = ["account_id", "reading_date"]
ACCOUNT_HOUR = ["account_id", *HOUR]
ACCOUNT_MONTH = ["bill_month", "account_id"]
UTILITY_MONTH = ["bill_month", "utility_id"]
VOLTAGE_MONTH = [*UTILITY_MONTH, "voltage_level"]
ZONE_MONTH = ["bill_month", "zone_id"]
ZONE_HOUR = ["zone_id", *HOUR]
UTILITY_ZONE_HOUR = ["utility_id", *ZONE_HOUR]
TARIFF_HOUR = ["utility_id", "zone_id", "voltage_level", "service_class", *HOUR]


def ddl(table: str) -> str:
    """Return a table's schema as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
