"""A synthetic shop dataset of nine orders, small enough to compute every report by hand."""

from tallymart.schemas import SOURCE_FILE_SCHEMAS
from tallymart.sources.deliveries import STAGING_FILES
from tests.support import make_staging

ROWS = {
    "stg_orders": [
        "o1,c1,delivered,2017-04-25 09:00:00,2017-05-02 10:00:00",
        "o2,c2,shipped,2018-04-20 23:59:59,",
        "o3,c1,invoiced,2018-04-21 00:00:00,",
        "o4,c2,delivered,2018-04-23 12:00:00,2018-04-27 08:00:00",
        "o5,c1,delivered,2018-04-24 00:00:00,2018-04-30 08:00:00",
        "o6,c9,processing,2018-04-28 15:00:00,",
        "o7,c2,canceled,2018-05-01 23:30:00,",
        "o8,c1,processing,,",
        "o9,c1,processing,2018-01-01 08:00:00,",
    ],
    "stg_items": [
        "o1,1,p1,s1,90.00,10.00",
        "o2,1,p1,s1,40.00,5.00",
        "o2,2,p1,s1,40.00,5.00",
        "o3,1,p2,s2,20.00,2.50",
        "o4,1,p2,s2,10.00,2.50",
        "o5,1,p1,s1,70.00,10.00",
        "o6,1,p3,s3,15.00,5.00",
        "o6,2,p3,s3,15.00,5.00",
        "o7,1,p2,s2,45.00,5.00",
        "o8,1,p1,s1,1.00,1.00",
    ],
    "stg_customers": [
        "c1,u1,01001,alpha,AA",
        "c1,u1,01001,moved,AA",
        "c2,u2,20002,beta,BB",
    ],
    "stg_products": ["p1,cat_a,500,20,10,15", "p2,cat_b,250,16,5,11", "p3,,,,,"],
    "stg_sellers": ["s1,alpha,AA", "s2,alpha,AA", "s3,alpha,BB"],
    "stg_translation": ["cat_a,category_a"],
}


def shop_staging(spark):
    """Return the shop dataset as staging tables."""
    row_templates = {
        "orders": "{row},2018-05-02",
        "items": "{row},2018-05-02",
        "customers": "{number},{row},2018-05-02",
        "products": "{number},{row},2018-05-02",
        "sellers": "{number},{row}",
        "translation": "{row}",
    }
    tables = {
        name: "\n".join(
            template.format(number=row_no, row=row)
            for row_no, row in enumerate(ROWS[f"stg_{name}"])
        )
        for name, template in row_templates.items()
    }
    return make_staging(spark, **tables)


def shop_files(*excluded_files: str) -> dict[str, str]:
    """Return the shop dataset as CSV text, keyed by file name."""
    return {
        file_name: "\n".join(
            [",".join(SOURCE_FILE_SCHEMAS[file_name].names), *ROWS[table]]
        )
        for table, file_name in STAGING_FILES.items()
        if file_name not in excluded_files
    }
