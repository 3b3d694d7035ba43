"""DuckDB SQL for the product reports."""

from tallyhouse.functions.expressions_sql import with_ctes
from tallyhouse.plans import silver_sql
from tallyhouse.reports.sales_sql import CALENDAR_LINES

CATEGORY_MARGIN_BY_CUSTOMER_TYPE = with_ctes(
    """
    SELECT fiscal_year, category, customer_type, count(*) AS line_count,
        count(*) FILTER (costed) AS costed_lines, sum(net) FILTER (costed) AS net_amount,
        (sum(line_cost) FILTER (costed))::DECIMAL(38,4) AS cost_amount,
        net_amount - cost_amount AS margin_amount,
        margin_amount::DOUBLE / nullif(net_amount, 0)::DOUBLE AS margin_rate
    FROM priced GROUP BY fiscal_year, category, customer_type""",
    priced=f"""
    SELECT fiscal_year, category, customer_type, net_amount AS net,
        round(quantity::DECIMAL(38,4) * cost_price, 2) AS line_cost,
        net IS NOT NULL AND line_cost IS NOT NULL AS costed
    FROM ({CALENDAR_LINES})
    LEFT JOIN ({silver_sql.STG_PRODUCTS}) USING (product_id)
    LEFT JOIN ({silver_sql.STG_CUSTOMERS}) USING (customer_id)""",
)

PRODUCT_RETURN_RATES = with_ctes(
    """
    SELECT product_id, product_name, category, coalesce(sold, 0) AS sold_quantity,
        coalesce(returned, 0) AS returned_quantity, coalesce(n, 0) AS return_count,
        if(sold > 0, returned_quantity::DOUBLE / sold::DOUBLE, NULL) AS return_rate,
        (SELECT return_reason FROM sent_back r
            WHERE r.product_id = p.product_id AND return_reason <> ''
            GROUP BY return_reason ORDER BY count(*) DESC, return_reason LIMIT 1) AS top_reason
    FROM products p
    LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM sales GROUP BY ALL) USING (product_id)
    LEFT JOIN (
        SELECT product_id, sum(return_quantity) AS returned, count(*) AS n
        FROM sent_back GROUP BY ALL) USING (product_id)""",
    products=silver_sql.STG_PRODUCTS,
    sales=silver_sql.STG_SALES_TRANSACTIONS,
    sent_back=silver_sql.STG_RETURN_TRANSACTIONS,
)

PROMOTION_SALES = with_ctes(
    """
    SELECT promotion_id, program_name, budget_vnd, actual_cost_vnd, count(order_id) AS line_count,
        count(DISTINCT order_id) AS order_count, coalesce(sum(net_amount), 0) AS net_amount,
        coalesce(sum(discount_amount), 0) AS discount_amount
    FROM promotions LEFT JOIN qualifying USING (promotion_id) GROUP BY ALL""",
    promotions=f"""
    SELECT *, regexp_split_to_array(trim(applicable_products, ' '), ' *[,;] *') AS listed
    FROM ({silver_sql.STG_PROMOTION_PROGRAM})""",
    qualifying=f"""
    SELECT promotion_id, order_id, net_amount, discount_amount
    FROM promotions JOIN ({silver_sql.STG_SALES_TRANSACTIONS})
        ON order_date BETWEEN start_date AND end_date
    WHERE (target_channel = 'ALL' OR target_channel = channel)
        AND (target_region = 'ALL' OR target_region = region)
        AND (list_contains(listed, 'ALL') OR list_contains(listed, product_id))
        AND (min_order_quantity IS NULL OR min_order_quantity <= quantity)""",
)
