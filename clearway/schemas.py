"""Declared schemas of the input tables.

Every reader in :mod:`clearway.sources` applies one of these schemas instead of
inferring types, so a file with unexpected columns fails early and measures
stay text until :mod:`clearway.operators.manifest` types them on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

MANIFEST_TEXT_COLUMNS = [
    "master_bill", "waybill", "carton_id", "tracking_no", "hs_code", "name_en",
    "name_zh", "material", "product_url", "unit_price", "quantity", "gross_kg",
    "vat_no", "eori", "consignee", "street", "postcode", "city", "country_code",
    "country_name", "delivery_country", "incoterm", "incoterm_city", "regime",
]

MANIFEST = T.StructType(
    [T.StructField("shipment_id", S), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, S) for c in MANIFEST_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)

MANIFEST_COLUMNS = [f.name for f in MANIFEST.fields]

# Spreadsheet headers of a manifest workbook and the column each one feeds.
MANIFEST_HEADERS = {
    "提单号": "master_bill",
    "运单号": "waybill",
    "货箱编号": "carton_id",
    "跟踪号": "tracking_no",
    "产品海关编码": "hs_code",
    "产品英文品名": "name_en",
    "产品中文品名": "name_zh",
    "材质（须填写英文）": "material",
    "产品销售链接": "product_url",
    "产品申报单价": "unit_price",
    "产品申报数量": "quantity",
    "货箱重量(KG)": "gross_kg",
    "VAT号": "vat_no",
    "EORI": "eori",
    "收件人": "consignee",
    "地址": "street",
    "邮编": "postcode",
    "城市": "city",
    "国家代码": "country_code",
    "国家全称": "country_name",
    "收件人国家": "delivery_country",
    "交货条款": "incoterm",
    "交货城市": "incoterm_city",
    "清关方式": "regime",
}

# Tariff as stored: the anti-dumping marker is still text here.
TARIFF_RAW = T.StructType([
    T.StructField("hs_code", S),
    T.StructField("duty", S),
    T.StructField("benchmark_eur_kg", T.DoubleType()),
    T.StructField("anti_dumping", S),
    T.StructField("description_en", S),
    T.StructField("description_zh", S),
    T.StructField("looked_up_on", T.DateType()),
    T.StructField("link", S),
])

TARIFF = T.StructType([
    T.StructField("hs_code", S),
    T.StructField("duty", S),
    T.StructField("benchmark_eur_kg", T.DoubleType()),
    T.StructField("anti_dumping", T.BooleanType()),
    T.StructField("description_en", S),
    T.StructField("description_zh", S),
    T.StructField("looked_up_on", T.DateType()),
    T.StructField("link", S),
])

TARIFF_COLUMNS = [f.name for f in TARIFF.fields]

# Headers of the tab-separated tariff file and the column each one feeds.  The
# anti-dumping column appears under two spellings.
TARIFF_HEADERS = {
    "hscode": "hs_code",
    "Duty": "duty",
    "import_euro_kg": "benchmark_eur_kg",
    "anti_dumping": "anti_dumping",
    "anti-dumping": "anti_dumping",
    "description_hscode": "description_en",
    "description_en_chinois": "description_zh",
    "date_search": "looked_up_on",
    "lien": "link",
}

SENDERS = T.StructType([
    T.StructField("sender_id", T.LongType()),
    T.StructField("sender_name", S),
    T.StructField("sender_address", S),
    T.StructField("sender_country", S),
    T.StructField("sender_street", S),
    T.StructField("sender_city", S),
    T.StructField("sender_postcode", S),
])

# Headers of the exporter sheet and the column each one feeds.
SENDER_HEADERS = {
    "发件人代码": "sender_id",
    "发件人英文": "sender_name",
    "完整地址": "sender_address",
    "国家代码": "sender_country",
    "地址": "sender_street",
    "城市": "sender_city",
    "邮编": "sender_postcode",
}

SHIPMENT_PARAMS = T.StructType([
    T.StructField("shipment_id", S),
    T.StructField("sender_id", T.LongType()),
    T.StructField("freight_text", S),
])

TARIFF_PAGES = T.StructType([
    T.StructField("hs_code", S),
    T.StructField("fetched_on", T.DateType()),
    T.StructField("html", S),
])

TRANSLATIONS = T.StructType([
    T.StructField("description_en", S),
    T.StructField("description_zh", S),
])

TRADE_STATS_RAW = T.StructType([
    T.StructField("cn8", S),
    T.StructField("body", S),
])

# Shape of a stored trade-statistics response.  Leaves are read as text so
# that numbers written with a dot as thousands separator survive parsing.
TRADE_STATS_BODY = (
    "rows array<struct<country:string, samples:map<string, "
    "struct<importValue:string, importQuantity:string>>>>"
)

TABLES = {
    "manifest": MANIFEST,
    "tariff": TARIFF_RAW,
    "senders": SENDERS,
    "shipment_params": SHIPMENT_PARAMS,
    "tariff_pages": TARIFF_PAGES,
    "translations": TRANSLATIONS,
    "trade_stats_raw": TRADE_STATS_RAW,
}
