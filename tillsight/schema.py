"""The canonical invoice line schema used by every stage downstream of ingestion."""

LINE_COLUMNS = (
    "transaction_id",
    "invoice_date",
    "customer_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "region",
)
REQUIRED_COLUMNS = ("transaction_id", "invoice_date", "quantity", "unit_price")
OPTIONAL_COLUMNS = tuple(name for name in LINE_COLUMNS if name not in REQUIRED_COLUMNS)

# Schema for feeds that are already typed. ``row_seq`` is a line's unique position in the feed.
TYPED_FEED_SCHEMA = (
    "row_seq bigint, transaction_id string, invoice_date timestamp_ntz, customer_id string, "
    "product_id string, product_name string, quantity bigint, unit_price decimal(18,4), "
    "region string"
)
