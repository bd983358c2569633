"""Declared schemas of the raw tables, in load (column) order.

Every column is nullable: the raw layer declares no keys or NOT NULL
constraints.  Money is decimal(38,4); identifiers are bigint; time-of-day
and a few numeric-looking fields stay text as the loads receive them.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_DDL = {
    "country": "country_id bigint, country string, iso_currency string, iso_country string, "
               "city_id bigint, city string, city_population string",
    "franchise": "franchise_id bigint, first_name string, last_name string, city string, "
                 "country string, e_mail string, phone_number string",
    "truck": "truck_id bigint, menu_type_id bigint, primary_city string, region string, "
             "iso_region string, country string, iso_country_code string, franchise_flag bigint, "
             "year bigint, make string, model string, ev_flag bigint, franchise_id bigint, "
             "truck_opening_date date",
    "pos_location": "location_id bigint, placekey string, location string, city string, "
                    "region string, iso_country_code string, country string",
    "poi": "location_id bigint, placekey string, location_name string, longitude double, "
           "latitude double, street_address string, city string, region string, country string, "
           "phone_number string, top_category string, sub_category string, polygon_wkt string",
    "menu": "menu_id bigint, menu_type_id bigint, menu_type string, truck_brand_name string, "
            "menu_item_id bigint, menu_item_name string, item_category string, "
            "item_subcategory string, cost_of_goods_usd decimal(38,4), "
            "sale_price_usd decimal(38,4), menu_item_health_metrics_obj string",
    "menu_version": "menu_version_id bigint, menu_item_id bigint, valid_from date, "
                    "cost_of_goods_usd decimal(38,4), sale_price_usd decimal(38,4)",
    "customer_loyalty": "customer_id bigint, first_name string, last_name string, city string, "
                        "country string, postal_code string, preferred_language string, "
                        "gender string, favourite_brand string, marital_status string, "
                        "children_count string, sign_up_date date, birthday_date date, "
                        "e_mail string, phone_number string",
    "order_header": "order_id bigint, truck_id bigint, location_id double, customer_id bigint, "
                    "discount_id string, shift_id bigint, shift_start_time string, "
                    "shift_end_time string, order_channel string, order_ts timestamp_ntz, "
                    "served_ts string, order_currency string, order_amount decimal(38,4), "
                    "order_tax_amount string, order_discount_amount string, "
                    "order_total decimal(38,4)",
    "order_detail": "order_detail_id bigint, order_id bigint, menu_item_id bigint, "
                    "discount_id string, line_number bigint, quantity decimal(5,0), "
                    "unit_price decimal(38,4), price decimal(38,4), "
                    "order_item_discount_amount string",
    "weather_day": "postal_code string, country string, city_name string, date_valid_std date, "
                   "avg_temperature_air_2m_f decimal(5,1), tot_precipitation_in decimal(5,2), "
                   "max_wind_speed_100m_mph decimal(5,1)",
    "statement_log": "query_id string, query_text string, query_type string, "
                     "database_name string, schema_name string, object_name string, "
                     "user_name string, role_name string, warehouse_name string, "
                     "execution_status string, start_time timestamp_ntz, end_time timestamp_ntz, "
                     "execution_time_ms bigint, queued_time_ms bigint, "
                     "credits_used decimal(38,6)",
    "access_grant": "grant_seq bigint, granted_at timestamp_ntz, action string, privilege string, "
                    "object_kind string, object_name string, grant_mode string, "
                    "grantee_kind string, grantee_name string, granted_by string",
}

#: The eight point-of-sale and loyalty tables that the CSV loads fill.
RAW_POS_TABLES = ("country", "franchise", "pos_location", "menu", "truck",
                  "order_header", "order_detail")
RAW_CUSTOMER_TABLES = ("customer_loyalty",)
LOADED_TABLES = RAW_POS_TABLES + RAW_CUSTOMER_TABLES

#: Every table the jobs read.
ALL_TABLES = tuple(_DDL)

#: Declared maximum text lengths: (table, column, characters).
LENGTH_LIMITS = (
    ("country", "iso_currency", 3),
    ("country", "iso_country", 2),
    ("order_header", "order_currency", 3),
)

#: Identifying key of each table, in order.
TABLE_KEYS = {
    "country": ("city_id",),
    "franchise": ("franchise_id",),
    "truck": ("truck_id",),
    "pos_location": ("location_id",),
    "poi": ("location_id",),
    "menu": ("menu_id",),
    "customer_loyalty": ("customer_id",),
    "order_header": ("order_id",),
    "order_detail": ("order_detail_id",),
    "weather_day": ("postal_code", "country", "date_valid_std"),
    "statement_log": ("query_id",),
    "access_grant": ("grant_seq",),
}


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\d+\)|\w+)\s*(?:,|$)")


def _type(text: str) -> T.DataType:
    if text.startswith("decimal("):
        precision, scale = text[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[text]


def parse_ddl(text: str) -> T.StructType:
    """Parse a flat ``name type, ...`` list into a StructType, all nullable."""
    return T.StructType([T.StructField(m.group(1), _type(m.group(2)), True)
                         for m in _FIELD.finditer(text)])


def schema(name: str) -> T.StructType:
    """The table's declared schema as a StructType, all fields nullable."""
    return parse_ddl(_DDL[name])
