"""Provider-specific aliases for the canonical column names."""

# Feed kind -> canonical column -> aliases, in priority order.
ALIASES = {
    "rebate": {
        "tran_date": ("trandate", "transaction_date"),
        "net_amount": ("netamount", "net_amt", "amount"),
        "gross_sales": ("grosssales", "gross_amount", "sales_amount", "total_sales"),
    },
    "affiliate": {
        "affiliate_id": ("id",),
        "affiliate_name": ("companyname", "company_name", "name"),
        "parent_id": ("parent",),
        "program_tier": ("program_tier_id_tier", "sponsor_tier", "paint_sponsor"),
    },
    "partner": {
        "partner_name": ("name", "partnername"),
    },
}

ID_COLUMNS = ("affiliate_id", "partner_id", "parent_id")

# Placeholder for a missing shop or supplier name.
UNKNOWN_NAME = "Unknown"
