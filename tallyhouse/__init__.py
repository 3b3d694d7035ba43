"""A sales and distribution warehouse on Spark that builds marts from CSV and workbook extracts."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
