WITH cells (table_name, column_name, text, lost) AS (
    SELECT 'erp_products', 'list_price', list_price, $money(list_price) IS NULL FROM erp_products
    UNION ALL SELECT 'erp_products', 'unit_cost', unit_cost, $money(unit_cost) IS NULL FROM erp_products
    UNION ALL SELECT 'erp_products', 'launched_on', launched_on, $year_first(launched_on) IS NULL FROM erp_products
    UNION ALL SELECT 'erp_orders', 'ordered_on', ordered_on,
        coalesce($year_first(ordered_on), $day_first(ordered_on)) IS NULL FROM erp_orders
    UNION ALL SELECT 'erp_orders', 'total_value', total_value, $money(total_value) IS NULL FROM erp_orders
    UNION ALL SELECT 'erp_order_items', 'quantity', quantity, $integer(quantity) IS NULL FROM erp_order_items
    UNION ALL SELECT 'erp_order_items', 'unit_price', unit_price, $money(unit_price) IS NULL FROM erp_order_items
    UNION ALL SELECT 'erp_order_items', 'discount_pct', discount_pct,
        $percent(discount_pct) IS NULL FROM erp_order_items
    UNION ALL SELECT 'erp_order_items', 'gross_value', gross_value,
        $money(gross_value) IS NULL FROM erp_order_items
    UNION ALL SELECT 'erp_payments', 'instalments', instalments, $integer(instalments) IS NULL FROM erp_payments
    UNION ALL SELECT 'erp_payments', 'amount', amount, $money(amount) IS NULL FROM erp_payments
    UNION ALL SELECT 'erp_payments', 'fee_pct', fee_pct, $percent(fee_pct) IS NULL FROM erp_payments
    UNION ALL SELECT 'erp_payments', 'net_amount', net_amount, $money(net_amount) IS NULL FROM erp_payments
    UNION ALL SELECT 'erp_payments', 'due_on', due_on, $year_first(due_on) IS NULL FROM erp_payments
    UNION ALL SELECT 'erp_payments', 'paid_on', paid_on, $year_first(paid_on) IS NULL FROM erp_payments
    UNION ALL SELECT 'erp_stock', 'snapshot_on', snapshot_on, $year_first(snapshot_on) IS NULL FROM erp_stock
    UNION ALL SELECT 'erp_stock', 'balance', balance, $integer(balance) IS NULL FROM erp_stock
    UNION ALL SELECT 'crm_customers', 'registered_on', registered_on,
        coalesce($year_first(registered_on), $day_first(registered_on)) IS NULL FROM crm_customers
    UNION ALL SELECT 'crm_sellers', 'hired_on', hired_on, $year_first(hired_on) IS NULL FROM crm_sellers
    UNION ALL SELECT 'crm_sellers', 'left_on', left_on, $year_first(left_on) IS NULL FROM crm_sellers
    UNION ALL SELECT 'crm_sellers', 'monthly_target', monthly_target,
        $money(monthly_target) IS NULL FROM crm_sellers
    UNION ALL SELECT 'crm_assignments', 'started_on', started_on, $year_first(started_on) IS NULL FROM crm_assignments
    UNION ALL SELECT 'crm_assignments', 'ended_on', ended_on, $year_first(ended_on) IS NULL FROM crm_assignments
    UNION ALL SELECT 'crm_opportunities', 'opened_on', opened_on, $year_first(opened_on) IS NULL FROM crm_opportunities
    UNION ALL SELECT 'crm_opportunities', 'probability_pct', probability_pct,
        $integer(probability_pct) IS NULL FROM crm_opportunities
    UNION ALL SELECT 'crm_opportunities', 'estimated_value', estimated_value,
        $money(estimated_value) IS NULL FROM crm_opportunities
    UNION ALL SELECT 'crm_opportunities', 'closed_on', closed_on, $year_first(closed_on) IS NULL FROM crm_opportunities
    UNION ALL SELECT 'crm_opportunities', 'cycle_days', cycle_days,
        $integer(cycle_days) IS NULL FROM crm_opportunities
    UNION ALL SELECT 'crm_visits', 'visited_on', visited_on, $year_first(visited_on) IS NULL FROM crm_visits
    UNION ALL SELECT 'crm_visits', 'duration_min', duration_min, $integer(duration_min) IS NULL FROM crm_visits
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS missing,
       count(*) FILTER (lost AND trim(text, ' ') <> '') AS unreadable,
       min(text) FILTER (lost AND trim(text, ' ') <> '') AS first_unreadable
FROM cells
GROUP BY ALL
