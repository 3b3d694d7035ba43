"""Test each audit on small synthetic inputs with known defects against hand-computed results."""

import pytest

from tallyhouse.quality import bronze, reconcile, structure, transactions, versions
from tallyhouse.sources.specs import (
    CUSTOMERS,
    DISTRIBUTOR_ORDERS,
    EMPLOYEES,
    PRODUCTS,
    RETURNS,
    SALES,
    TARGETS,
    TERRITORIES,
)
from tallyhouse.storage.warehouse import INGEST_LOG
from tests.support.examples import Example, check_all

LOADS = {
    CUSTOMERS: """
        customer_id join_date  _source_file _batch_id _ingested_at
        a           2024-02-30 ok           b1        2025-01-01
        a           2024-02-30 ok           b1        2025-01-01
        a           nan        short        b1        2025-01-02
        nan         ''         half         b2        2025-01-03
        ''          45292      silent       b2        2025-01-04
    """,
    INGEST_LOG: """
        log_id source_name     batch_id source_file status  rows_loaded duration_sec started_at
        1      customer_master b1       ok          FAILED  9           1            2025-01-01
        2      customer_master b1       ok          SUCCESS 2           2            2025-01-01
        3      customer_master b1       short       SUCCESS 5           -            2025-01-02
        4      customer_master b1       short       FAILED  0           -            -
        5      customer_master b2       half        FAILED  0           6            2025-01-03
        6      customer_master b2       -           FAILED  0           -            2025-01-03
        7      elsewhere       b2       other       SUCCESS -           -            -
    """,
}

ASSIGNMENTS = {TERRITORIES: """
        territory_id customer_id employee_id effective_date expiry_date
        T1           c           B           2024-01-01     2024-01-31
        T1           c           B           2024-01-01     2024-01-31
        T2           c           A           2024-01-31     -
        T3           c           C           2024-02-01     -
        T4           c           D           2024-06-02     2024-06-01
        T5           c           ''          2024-01-01     -
        T6           d           A           2024-01-01     2024-01-31
        T7           d           B           2024-02-01     -
    """}

HISTORIES = {EMPLOYEES: """
        employee_id version effective_date region
        E1          v1      2024-01-01     North
        E1          v2      2024-03-01     -
        E1          v3      2024-03-01     South
        E2          -       2024-01-01     North
        E2          -       -              North
    """}

PLANS = {
    TARGETS: """
        employee_id year month plan_version effective_from target_revenue
        E1          2024 1     v1           2024-01-01     100
        E1          2024 1     v2           2024-02-01     0
        E1          2024 1     draft        -              7
        E1          2024 2     v1           2024-01-01     10
        E1          2024 2     v2           2024-01-01     30
        E2          2024 13    v1           2024-01-01     5
        E2          2024 13    v2           2024-02-01     5.0
    """,
    SALES: """
        order_id product_id employee_id order_date
        1        P          E1          2024-01-05
        2        P          E2          2024-01-05
    """,
}

EXAMPLES = [
    Example(
        transactions.return_integrity,
        {
            SALES: """
                order_id product_id order_date quantity
                1        P          2024-01-10 5
                2        P          2024-01-10 5
                3        P          2024-01-10 -
            """,
            RETURNS: """
                return_id original_order_id product_id return_date return_quantity
                all       1                 P          2024-01-10  5
                early     2                 P          2024-01-09  3
                excess    2                 P          -           3
                unknown   3                 P          2024-01-12  9
                other     1                 Q          2024-01-12  1
                stray     -                 P          2024-01-12  1
            """,
        },
        """
        return_id order_date sold_quantity days_to_return returned_total verdict
        all       2024-01-10 5             0              5              ok
        early     2024-01-10 5             -1             6              before_order
        excess    2024-01-10 5             -              6              over_returned
        unknown   2024-01-10 -             2              9              ok
        other     -          -             -              -              product_not_in_order
        stray     -          -             -              -              unknown_order
        """,
    ),
    Example(
        transactions.calendar_coverage,
        {RETURNS: """
                return_id return_date
                1         2021-12-31
                2         2022-01-01
                3         2022-01-01
                4         2026-12-31
                5         2027-01-01
                6         soon
            """},
        """
        row_count undated_rows rows_before rows_after first_date last_date  days_covered
        6         1            1           1          2021-12-31 2027-01-01 2
        0         0            0           0          -          -          0
        0         0            0           0          -          -          0
        """,
    ),
    Example(
        transactions.source_arithmetic_checks,
        {
            SALES: """
                order_id product_id order_date order_quarter gross_amount discount_amount net_amount
                near     P          2024-04-01 2             10           1               9.1
                far      P          2024-04-01 1             10           1               9.11
                open     P          2024-04-01 -             10           -               3
            """,
            DISTRIBUTOR_ORDERS: """
                order_id qty_ordered qty_delivered fill_rate_pct
                thirds   3           2             66
                nothing  0           2             66
            """,
            RETURNS: "return_id return_date return_month \n late 2024-05-01 4",
        },
        """
        record_id product_id column_name   stated expected
        far       P          net_amount    9.11   9
        far       P          order_quarter 1      2
        thirds    ''         fill_rate_pct 66     66.6667
        late      ''         return_month  4      5
        """,
    ),
    Example(
        transactions.recover_delivery_dates,
        {DISTRIBUTOR_ORDERS: """
                order_id expected_delivery_date actual_delivery_date ontime_delivery
                1        45292.0                03/01/2024           Y
                2        2024-01-01             45292                Yes
                3        45293                  45292                1
                4        30/02/2024             45292                -
            """},
        """
        order_id expected_delivery_date days_late flagged_on_time flag_agrees
        1        2024-01-01             2         True            False
        2        2024-01-01             0         False           False
        3        2024-01-02             -1        True            True
        4        -                      -         False           -
        """,
    ),
    Example(
        bronze.sales_reload_conflicts,
        {SALES: """
                order_id product_id order_date net_amount _ingested_at _source_file
                same     P          2024-01-01 3          2025-01-01   a
                same     P          2024-01-01 3.0        2025-01-02   a
                later    P          2024-01-01 9          2025-01-01   z
                later    P          2024-01-01 -          2025-01-02   a
                later    P          2024-01-01 -          2025-01-02   b
                later    P          -          4          2025-01-03   a
                file     P          2024-01-01 9          2025-01-01   a
                file     P          2024-01-01 1          2025-01-01   b
                value    P          2024-01-01 10         2025-01-01   a
                value    P          2024-01-01 9          2025-01-01   a
            """},
        """
        order_id row_count variant_count first_net_amount final_net_amount tied
        later    3         2             9                -                False
        file     2         2             9                1                True
        value    2         2             9                10               True
        """,
    ),
    Example(
        bronze.bronze_inventory,
        LOADS,
        """
        table_name      row_count file_count batch_count first_ingested_at last_ingested_at
        customer_master 5         4          2           2025-01-01        2025-01-04
        product_master  0         0          0           -                 -
        """,
        where="table_name IN ('customer_master', 'product_master')",
    ),
    Example(
        bronze.profile_bronze_keys,
        LOADS | HISTORIES,
        """
        key_columns         row_count blank_rows distinct_keys repeated_keys max_rows_per_key
        customer_id         5         1          2             1             3
        employee_id         5         0          2             2             3
        employee_id,version 5         2          3             0             1
        """,
        where="row_count > 0",
    ),
    Example(
        bronze.quarantine_bad_values,
        LOADS,
        """
        table_name      column_name source_file raw_value  occurrences
        customer_master join_date   ok          2024-02-30 2
        customer_master join_date   silent      45292      1
        """,
    ),
    Example(
        reconcile.reconcile_log_to_bronze,
        LOADS,
        """
        batch_id source_file bronze_rows logged_rows verdict
        b1       ok          2           2           ok
        b1       short       1           5           count_differs
        b2       half        1           0           failed_with_rows
        b2       ''          0           0           failed
        b2       silent      1           0           unlogged
        """,
    ),
    Example(
        reconcile.ingest_log_health,
        LOADS,
        """
        successes failures rows_loaded avg_duration_sec last_success_at files_to_retry has_success
        2         4        7           3                2025-01-02      1              True
        1         0        0           -                -               0              True
        0         0        0           -                -               0              False
        """,
        where="source_name IN ('customer_master', 'elsewhere', 'product_master')",
    ),
    Example(
        reconcile.reconcile_layer_counts,
        LOADS | HISTORIES | ASSIGNMENTS,
        """
        logged_rows bronze_rows rejected_rows superseded_rows silver_rows gold_rows
        7           5           1             2               2           2
        0           5           0             0               5           4
        0           8           0             0               8           -
        """,
        where="bronze_rows > 0",
    ),
    Example(
        structure.territory_overlaps,
        ASSIGNMENTS,
        """
        customer_id employee_a employee_b overlap_from overlap_to
        c           A          B          2024-01-31   2024-01-31
        c           A          C          2024-02-01   9999-12-31
        """,
    ),
    Example(
        structure.contested_customer_periods,
        ASSIGNMENTS,
        """
        customer_id contested_from contested_to employee_count
        c           2024-01-31     9999-12-31   2
        """,
    ),
    Example(
        structure.duplicate_key_report,
        ASSIGNMENTS | HISTORIES,
        """
        table_name            key_id version row_count
        stg_territory_mapping T1     ''      2
        stg_employees         E2     ''      2
        """,
    ),
    Example(
        structure.multi_version_employees,
        HISTORIES,
        """
        employee_id version_count current_count empty_periods region_changes current_region
        E1          3             1             1             2              South
        """,
    ),
    Example(
        structure.fact_sales_orphans,
        {
            **HISTORIES,
            CUSTOMERS: "customer_id \n C",
            PRODUCTS: "product_id \n P",
            SALES: """
                order_id product_id customer_id employee_id order_date net_amount
                1        P          C           E1          2023-12-31 -
                2        p          -           E1          2024-01-01 2
                3        P          ''          E9          2024-01-09 3
            """,
        },
        """
        dimension natural_id reason        line_count net_amount first_date last_date
        employee  E1         out_of_period 1          -          2023-12-31 2023-12-31
        employee  E9         unknown       1          3          2024-01-09 2024-01-09
        product   p          unknown       1          2          2024-01-01 2024-01-01
        customer  ''         blank         2          5          2024-01-01 2024-01-09
        """,
    ),
    Example(
        versions.plan_revisions,
        PLANS,
        """
        month first_version first_target latest_version latest_target target_change ambiguous
        1     v1            100          v2             0             -100          False
        2     v1            10           v2             30            20            True
        """,
    ),
    Example(
        versions.target_coverage,
        PLANS,
        """
        month mart_rows missing_target zero_target latest_targets targets_without_sales
        1     2         1              1           1              0
        2     0         0              0           1              1
        13    0         0              0           1              1
        """,
    ),
    Example(
        versions.top_version_counts,
        {
            TARGETS: "employee_id year month"
            + "".join(f"\n E 2024 {n}" for n in [*range(30), 29])
        },
        "month version_count \n 29 2" + "".join(f"\n {n} 1" for n in range(19)),
    ),
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    return check_all(spark, EXAMPLES, tmp_path_factory)


@pytest.mark.parametrize("name", [str(example) for example in EXAMPLES])
def test_audit_returns_expected_rows(outcomes, name):
    outcomes[name].result()
