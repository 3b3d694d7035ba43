"""Test each report on a small synthetic dataset against manually calculated results."""

import pytest

from tallyhouse.plans import calendar
from tallyhouse.reports import customers, distributors, products, sales, targets
from tallyhouse.sources import specs
from tests.support.examples import Example, check_all

RETAIL_TABLES = {
    specs.SALES: """
        order_id product_id customer_id employee_id order_date quantity net_amount region channel
        1        P          a           E1          2024-08-31 2        100        North  Shop
        1        Q          a           E1          2024-08-31 1        -          North  Web
        2        P          a           E2          2024-09-01 3        60         North  Shop
        3        P          b           E1          2024-09-02 5        20         -      Shop
        4        P          c           -           2027-01-01 10       999        North  Shop
    """,
    specs.CUSTOMERS: """
        customer_id customer_type region tax_code phone
        a           Kiosk         East   01-2     555
        b           Kiosk         East   012      777
        c           Market        West   000      (777)
        d           Market        West   555      000
    """,
    specs.PRODUCTS: """
        product_id category cost_price
        P          Tea      2.5025
        R          Rice     1
    """,
    specs.EMPLOYEES: """
        employee_id effective_date team
        E1          2024-01-01     Red
        E1          2024-09-02     Blue
        E2          2024-09-02     Blue
    """,
    specs.TARGETS: """
        employee_id year month plan_version effective_from effective_to target_revenue
        E1          2024 8     v1           2024-01-01     -            800
        E1          2024 8     v2           2024-03-01     2024-07-31   1600
        E1          2024 9     draft        -              -            10
        E1          2024 10    v1           2024-01-01     -            30
        E2          2024 9     v1           2024-09-30     -            30
    """,
    specs.RETURNS: """
        return_id product_id employee_id return_date return_quantity return_amount status
        1         P          E1          2024-10-01  4               15            Approved
        2         P          E1          2024-09-05  1               7             Pending
    """,
    specs.TERRITORIES: """
        territory_id customer_id employee_id effective_date expiry_date
        T9           a           E1          2024-01-01     -
        T1           a           E1          2024-08-01     2024-08-31
        T2           a           E2          2024-08-01     2024-08-31
    """,
    specs.PROMOTIONS: """
        promotion_id start_date end_date   applicable_products target_channel target_region
        everything   2024-08-31 2024-09-02 P;ALL               ALL            ALL
        twice        2024-01-01 2030-01-01 P,P                 Shop           North
        web          2024-08-31 2024-08-31 P,Q                 Web            ALL
        endless      2024-01-01 -          ALL                 ALL            ALL
        nowhere      2024-01-01 2030-01-01 ALL                 ALL            -
    """,
}

WHOLESALE_TABLES = {
    specs.DISTRIBUTORS: """
        distributor_id tier _ingested_at
        D1             A    2024-01-01
        D1             B    2024-02-01
        idle           A    2024-01-01
    """,
    specs.DISTRIBUTOR_ORDERS: """
        order_id distributor_id order_date gross_amount fill_rate_pct ontime_delivery
        1        D1             2024-01-31 10           100           Y
        2        D1             2024-02-01 20           50            Yes
        3        D1             2024-03-31 -            -             1
        4        D1             -          5            0             -
        5        D9             2024-02-01 7            0             Y
    """,
}

EXAMPLES = [
    Example(
        sales.sales_by_team_as_of,
        RETAIL_TABLES,
        """
        team year month line_count employee_count net_amount
        Red  2024 8     2          1              100
        Blue 2024 9     1          1              20
        """,
    ),
    Example(
        sales.territory_sales,
        RETAIL_TABLES,
        """
        territory_id year month line_count net_amount other_seller_lines
        T2           2024 8     2          100        2
        T9           2024 9     1          60         1
        ''           2024 9     1          20         0
        ''           2027 1     1          999        0
        """,
    ),
    Example(
        sales.sales_fiscal_rollup,
        RETAIL_TABLES,
        """
        depth fiscal_year region channel line_count order_count net_amount
        0     -           -      -       4          3           180
        1     2023        -      -       2          1           100
        1     2024        -      -       2          2           80
        2     2023        North  -       2          1           100
        2     2024        North  -       1          1           60
        2     2024        -      -       1          1           20
        3     2023        North  Shop    1          1           100
        3     2023        North  Web     1          1           -
        3     2024        North  Shop    1          1           60
        3     2024        -      Shop    1          1           20
        """,
    ),
    Example(
        sales.sales_by_calendar_day,
        RETAIL_TABLES,
        """
        date_key   day_of_week fiscal_year line_count net_amount
        2024-08-30 5           2023        0          0
        2024-08-31 6           2023        2          100
        2024-09-01 0           2024        1          60
        """,
        where="date_key BETWEEN '2024-08-30' AND '2024-09-01'",
    ),
    Example(
        sales.daily_sales_series,
        {specs.SALES: """
                order_id product_id province order_date net_amount
                1        P          Hue      2022-08-31 1
                2        P          Hue      2022-09-01 10
                3        P          ''       2022-09-01 99
            """},
        """
        date_key   line_count net_amount net_28_days net_fiscal_ytd net_year_ago
        2022-08-31 1          1          1           1              -
        2022-09-27 0          0          11          10             -
        2022-09-28 0          0          10          10             -
        2023-08-31 0          0          0           10             10
        """,
        where="date_key IN ('2022-08-31', '2022-09-27', '2022-09-28', '2023-08-31')",
    ),
    Example(
        targets.sales_vs_plan_in_force,
        RETAIL_TABLES,
        """
        employee_id month actual_sales plan_version target_revenue achievement_pct latest_target
        E1          8     100          v1           800            12.5            1600
        E1          9     20           -            -              -               10
        E2          9     60           v1           30             200             30
        """,
    ),
    Example(
        targets.full_target_scorecard,
        RETAIL_TABLES,
        """
        employee_id month actual_sales target_revenue actual_quantity new_customers
        E1          8     100          1600           3               1
        E1          9     20           10             5               1
        E1          10    0            30             0               0
        E2          9     60           30             3               0
        """,
    ),
    Example(
        targets.fiscal_ytd_attainment,
        RETAIL_TABLES,
        """
        employee_id month fiscal_year ytd_sales ytd_target ytd_achievement_pct month_rank
        E1          8     2023        100       1600       6.3                 1
        E1          9     2024        20        10         200                 1
        E2          9     2024        60        30         200                 1
        E1          10    2024        20        40         50                  1
        """,
    ),
    Example(
        targets.sales_net_of_returns,
        RETAIL_TABLES,
        """
        employee_id month actual_sales returned_amount net_sales achievement_pct
        E1          8     100          0               100       6.3
        E1          9     20           0               20        200
        E1          10    0            15              -15       -50
        E2          9     60           0               60        200
        """,
    ),
    Example(
        products.category_margin_by_customer_type,
        RETAIL_TABLES,
        """
        fiscal_year category line_count costed_lines cost_amount margin_amount margin_rate
        2023        Tea      1          1            5.01        94.99         0.9499
        2023        -        1          0            -           -             -
        2024        Tea      2          2            20.02       59.98         0.74975
        """,
    ),
    Example(
        products.product_return_rates,
        {
            **RETAIL_TABLES,
            specs.RETURNS: """
                return_id product_id return_quantity return_reason
                1         P          4               torn
                2         P          1               Wet
                3         P          -               ''
                4         P          -               ''
            """,
        },
        """
        product_id sold_quantity returned_quantity return_count return_rate top_reason
        P          20            5                 4            0.25        Wet
        R          0             0                 0            -           -
        """,
    ),
    Example(
        products.promotion_sales,
        RETAIL_TABLES,
        """
        promotion_id line_count order_count net_amount
        everything   4          3           180
        twice        3          3           1159
        web          1          1           0
        endless      0          0           0
        nowhere      0          0           0
        """,
    ),
    Example(
        customers.top_customers,
        RETAIL_TABLES,
        """
        fiscal_year region place customer_id net_amount sales_share
        2023        East   1     a           100        1
        2024        East   1     a           60         0.75
        2024        East   2     b           20         0.25
        """,
    ),
    Example(
        customers.customer_account_groups,
        RETAIL_TABLES,
        """
        customer_id account_id account_size
        a           a          3
        b           a          3
        c           a          3
        d           d          1
        """,
    ),
    Example(
        distributors.distributor_performance_with_idle,
        WHOLESALE_TABLES,
        """
        tier order_count total_gross_amount avg_fill_rate_pct ontime_rate last_order_date is_idle
        B    4           35                 50                0.5         2024-03-31      False
        A    0           -                  -                 -           -               True
        """,
    ),
    Example(
        distributors.delivery_by_tier_as_of,
        WHOLESALE_TABLES,
        """
        tier quarter distributor_count order_count total_gross_amount avg_fill_rate_pct ontime_rate
        A    1       1                 1           10                 100               1
        B    1       1                 2           20                 50                0.5
        """,
    ),
    Example(
        calendar.rebuild_fiscal_calendar,
        RETAIL_TABLES | WHOLESALE_TABLES,
        """
        fiscal_year first_day  day_count line_count distributor_order_count return_count net_amount
        2021        2022-01-01 90        0          0                       0            0
        2022        2022-04-01 365       0          0                       0            0
        2023        2023-04-01 366       0          4                       0            0
        2024        2024-04-01 365       4          0                       2            180
        2025        2025-04-01 365       0          0                       0            0
        2026        2026-04-01 365       1          0                       0            999
        2027        2027-04-01 275       0          0                       0            0
        """,
    ),
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    return check_all(spark, EXAMPLES, tmp_path_factory)


@pytest.mark.parametrize("name", [str(example) for example in EXAMPLES])
def test_report_matches_expected_rows(outcomes, name):
    outcomes[name].result()
