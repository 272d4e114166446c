"""Builders of small raw tables for tests.  All names and values are made up for the tests."""

from tidewater import schemas

ORDER_DEFAULTS = {
    "type": "DEBIT",
    "days_for_shipping_real": "3",
    "days_for_shipment_scheduled": "4",
    "benefit_per_order": "10.00",
    "sales_per_customer": "90.00",
    "delivery_status": "Advance shipping",
    "late_delivery_risk": "0",
    "category_id": "5",
    "category_name": "Tents",
    "customer_city": "Caguas",
    "customer_country": "Puerto Rico",
    "customer_email": "ann@mail.test",
    "customer_fname": "Ann",
    "customer_id": "1",
    "customer_lname": "Lee",
    "customer_password": "XXXXXXXXX",
    "customer_segment": "Consumer",
    "customer_state": "PR",
    "customer_street": "1 Main St",
    "customer_zipcode": "00725",
    "department_id": "2",
    "department_name": "Outdoors",
    "latitude": "18.2",
    "longitude": "-66.0",
    "market": "LATAM",
    "order_city": "Lima",
    "order_country": "Peru",
    "order_customer_id": "1",
    "order_date": "1/31/2017 10:15",
    "order_id": "100",
    "order_item_cardprod_id": "7",
    "order_item_discount": "10.00",
    "order_item_discount_rate": "0.10",
    "order_item_id": "1000",
    "order_item_product_price": "50.00",
    "order_item_profit_ratio": "0.1111",
    "order_item_quantity": "2",
    "sales": "100.00",
    "order_item_total": "90.00",
    "order_profit_per_order": "10.00",
    "order_region": "South America",
    "order_state": "Lima",
    "order_status": "COMPLETE",
    "order_zipcode": None,
    "product_card_id": "7",
    "product_category_id": "5",
    "product_description": None,
    "product_image": None,
    "product_name": "Trail Tent",
    "product_price": "50.00",
    "product_status": "0",
    "shipping_date": "2/3/2017 10:15",
    "shipping_mode": "Standard Class",
}

LOG_DEFAULTS = {
    "product": "Trail Tent",
    "category": "Tents",
    "date": "6/1/2017 10:02",
    "month": "Jun",
    "hour": "10",
    "department": "Outdoors",
    "ip": "10.0.0.1",
    "url": "/p/trail-tent",
}


def orders(spark, *rows):
    """Order lines: each row is a dict of overrides of the defaults."""
    data = [tuple({**ORDER_DEFAULTS, **r}[c] for c in schemas.ORDER_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.ORDER_LINES)


def logs(spark, *rows):
    data = [tuple({**LOG_DEFAULTS, **r}[c] for c in schemas.ACCESS_LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.ACCESS_LOGS)
