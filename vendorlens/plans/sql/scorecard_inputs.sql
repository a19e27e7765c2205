-- Shared stages of the scorecards, for DuckDB over the four exports registered as views.
-- {as_of} is replaced by a date expression; by default the newest order date of po_header.
-- Rounding and sums follow the library: prices in 10^-3 units, pass rates in 10^-5 units,
-- receipt scores in 10^-9 units, halves away from zero.
WITH params AS (
    SELECT CAST({as_of} AS DATE) AS as_of, CAST({as_of} AS DATE) - 90 AS start
),
hdr AS (
    SELECT DISTINCT po_id, po_rev, supplier_id, order_date
    FROM po_header, params
    WHERE po_status IN (1, 2) AND starts_with(po_id, 'PMS') AND order_date > params.start
),
lin AS (
    SELECT DISTINCT po_id, po_rev, line_id, item_id, ordered_qty, received_qty, price
    FROM po_line
    WHERE line_type = 0 AND line_status IN (1, 2)
),
order_lines AS (
    SELECT h.po_id, h.po_rev, l.line_id, h.supplier_id, h.order_date, l.item_id,
           l.ordered_qty, l.received_qty, l.price
    FROM hdr h JOIN lin l ON h.po_id = l.po_id AND h.po_rev = l.po_rev
),
items AS (SELECT DISTINCT item_id, item_type, item_status, description FROM item_master),
active AS (SELECT item_id FROM items WHERE item_type IN (0, 2) AND item_status = 0),
family AS (
    SELECT item_id FROM items
    WHERE item_type IN (0, 2) AND item_status = 0 AND ends_with(description, 'APPLE')
),
mv AS (SELECT DISTINCT * FROM movement),
-- price factor
lp_ranked AS (
    SELECT o.*, row_number() OVER (
        PARTITION BY item_id, supplier_id
        ORDER BY order_date DESC, po_id DESC, po_rev DESC, line_id DESC) AS rn
    FROM order_lines o WHERE item_id IN (SELECT item_id FROM family)
),
latest_prices AS (
    SELECT item_id, supplier_id, CAST(round(price, 3) AS DECIMAL(12, 3)) AS price, order_date, po_id
    FROM lp_ranked WHERE rn = 1
),
price_stats AS (
    SELECT item_id, count(u) AS suppliers, min(u) / 1000e0 AS min_price,
           max(u) / 1000e0 AS max_price, median(u) / 1000e0 AS median_price,
           (min(u) + max(u) + median(u)) / 3e0 / 1000e0 AS benchmark
    FROM (SELECT item_id, CAST(price * 1000 AS BIGINT) AS u FROM latest_prices)
    WHERE u IS NOT NULL GROUP BY item_id
),
price_benchmarks AS (SELECT * FROM price_stats),
price_raw AS (
    SELECT l.item_id, l.supplier_id, CAST(l.price AS DOUBLE) AS p, b.benchmark AS s,
           5e0 - 10e0 * (CAST(l.price AS DOUBLE) - b.benchmark) / b.benchmark AS raw
    FROM latest_prices l LEFT JOIN price_benchmarks b ON l.item_id = b.item_id
),
price_clamped AS (
    SELECT item_id, supplier_id,
           CASE WHEN s IS NULL OR s = 0 THEN 0e0
                WHEN p IS NULL THEN NULL
                WHEN raw < 0 THEN 0e0 WHEN raw > 10 THEN 10e0 ELSE raw END AS x
    FROM price_raw
),
price_scorecard AS (
    SELECT item_id, supplier_id,
           CAST(CASE WHEN x < 0 THEN -CAST(floor(-x * 1e3 + 0.5) AS BIGINT)
                     ELSE CAST(floor(x * 1e3 + 0.5) AS BIGINT) END AS DOUBLE) / 1e3 AS price_score
    FROM price_clamped
),
-- lead-time factor
po_item_totals AS (
    SELECT po_id, order_date, supplier_id, item_id,
           CAST(trunc(sum(ordered_qty)) AS BIGINT) AS ordered,
           CAST(trunc(sum(received_qty)) AS BIGINT) AS received,
           CAST(CAST((2 * CAST(sum(price) * 1000000 AS HUGEINT) * 10000 + count(price))
                     // (2 * count(price)) AS DECIMAL(24, 0)) * CAST(0.0000000001 AS DECIMAL(11, 10))
                AS DECIMAL(24, 10)) AS avg_price
    FROM order_lines GROUP BY po_id, order_date, supplier_id, item_id
),
window_receipts AS (
    SELECT log_id, po_id, item_id, tran_date, qty
    FROM mv, params WHERE tran_type = 12 AND tran_date > params.start
),
matched_receipts AS (
    SELECT r.log_id, t.po_id, t.order_date, t.supplier_id, t.item_id, t.ordered,
           r.tran_date AS received_date, CAST(trunc(r.qty) AS BIGINT) AS received_qty,
           CAST(r.tran_date - t.order_date AS INTEGER) AS lead_days
    FROM window_receipts r JOIN po_item_totals t ON r.po_id = t.po_id AND r.item_id = t.item_id
),
returned_po_items AS (
    SELECT po_id, item_id, CAST(sum(received_qty) AS BIGINT) AS returned_qty
    FROM (SELECT DISTINCT po_id, item_id, log_id, received_qty
          FROM matched_receipts WHERE received_qty < 0)
    GROUP BY po_id, item_id
),
receipt_z AS (
    SELECT m.*, (lead_days - 18e0) / 2e0 AS z
    FROM matched_receipts m
    WHERE NOT EXISTS (SELECT 1 FROM returned_po_items x
                      WHERE x.po_id = m.po_id AND x.item_id = m.item_id)
),
receipt_points AS (
    SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z <= -5 THEN 5e0
                   WHEN z <= 10 THEN 10e0 - abs(z) ELSE 0e0 END AS points
    FROM receipt_z
),
receipt_lead_scores AS (
    SELECT *, CASE WHEN z > 10 THEN 0e0 ELSE points * received_qty / NULLIF(ordered, 0) END AS score
    FROM receipt_points
),
po_units AS (
    SELECT po_id, supplier_id, item_id, count(*) AS receipts,
           sum(CASE WHEN score < 0 THEN -CAST(floor(-score * 1e9 + 0.5) AS BIGINT)
                    ELSE CAST(floor(score * 1e9 + 0.5) AS BIGINT) END) AS po_units
    FROM receipt_lead_scores GROUP BY po_id, supplier_id, item_id
),
lead_time_scorecard AS (
    SELECT item_id, supplier_id, sum(po_units) / count(po_units) / 1e9 AS lead_time_score,
           count(po_units) AS po_count
    FROM po_units WHERE item_id IN (SELECT item_id FROM family)
    GROUP BY item_id, supplier_id
),
-- quality factor
dock_receipts AS (
    SELECT log_id, item_id, supplier_id, note, tran_date, qty
    FROM mv, params
    WHERE tran_type = 12 AND loc_id = 'RCV' AND starts_with(note, 'RCV')
      AND tran_date > params.start AND item_id IN (SELECT item_id FROM active)
),
inspection_lot_quantities AS (
    SELECT split_part(note, '|', 1) AS lot, item_id, CAST(sum(qty) AS DECIMAL(30, 6)) AS inspected_qty
    FROM mv, params
    WHERE tran_type = 24 AND loc_id = 'RCV' AND to_loc = 'IQC' AND tran_date > params.start
    GROUP BY 1, 2
),
passed_lot_quantities AS (
    SELECT note AS lot, item_id, CAST(sum(qty) AS DECIMAL(30, 6)) AS passed_qty
    FROM mv, params
    WHERE tran_type = 24 AND loc_id = 'IQC' AND to_loc = 'IQC_P' AND tran_date > params.start
    GROUP BY 1, 2
),
inspected_lots AS (
    SELECT d.log_id, d.supplier_id, d.item_id, i.lot, i.inspected_qty
    FROM dock_receipts d JOIN inspection_lot_quantities i ON d.note = i.lot AND d.item_id = i.item_id
),
passed_lots AS (
    SELECT il.log_id, il.supplier_id, il.item_id, il.lot, il.inspected_qty, p.passed_qty
    FROM inspected_lots il JOIN passed_lot_quantities p ON il.lot = p.lot AND il.item_id = p.item_id
),
rate_sums AS (
    SELECT item_id, supplier_id, CAST(sum(inspected_qty) AS DECIMAL(30, 6)) AS inspected,
           CAST(sum(passed_qty) AS DECIMAL(30, 6)) AS passed
    FROM passed_lots GROUP BY item_id, supplier_id
),
rate_units AS (
    SELECT item_id, supplier_id, inspected, passed,
           CAST(CASE WHEN dn = 0 THEN NULL
                     ELSE sign(pn) * sign(dn) * ((2 * abs(pn) * 100000 + abs(dn)) // (2 * abs(dn)))
                END AS BIGINT) AS ru
    FROM (SELECT *, CAST(passed * 1000000 AS HUGEINT) AS pn,
                 CAST(inspected * 1000000 AS HUGEINT) AS dn FROM rate_sums)
),
pass_rates AS (
    SELECT item_id, supplier_id, inspected, passed,
           CAST(ru * CAST(0.00001 AS DECIMAL(6, 5)) AS DECIMAL(10, 5)) AS pass_rate, ru
    FROM rate_units
),
quality_stats AS (
    SELECT item_id, count(ru) AS suppliers, min(ru) / 1e5 AS min_rate, max(ru) / 1e5 AS max_rate,
           median(ru) / 1e5 AS median_rate, (min(ru) + max(ru) + median(ru)) / 3e0 / 1e5 AS benchmark
    FROM pass_rates WHERE ru IS NOT NULL GROUP BY item_id
),
quality_benchmarks AS (SELECT * FROM quality_stats),
family_rates AS (
    SELECT r.item_id, r.supplier_id, r.inspected, r.passed, r.ru / 1e5 AS r, b.benchmark AS s,
           b.min_rate, b.max_rate, b.median_rate
    FROM pass_rates r LEFT JOIN quality_benchmarks b ON r.item_id = b.item_id
    WHERE r.item_id IN (SELECT item_id FROM family)
),
quality_scorecard AS (
    SELECT item_id, supplier_id,
           CASE WHEN r IS NULL OR s IS NULL THEN NULL
                WHEN r > s THEN CASE WHEN 1e0 - s = 0 THEN NULL
                                     ELSE least(10e0, 5e0 + 5e0 * (r - s) / (1e0 - s)) END
                WHEN r < s THEN CASE WHEN s = 0 THEN NULL
                                     ELSE greatest(0e0, 5e0 + 5e0 * (r - s) / s) END
                ELSE 5e0 END AS pass_rate_score
    FROM family_rates
),
-- scorecards
lead_rounded AS (
    SELECT item_id, supplier_id,
           CAST(CASE WHEN x < 0 THEN -CAST(floor(-x * 1e3 + 0.5) AS BIGINT)
                     ELSE CAST(floor(x * 1e3 + 0.5) AS BIGINT) END AS DOUBLE) / 1e3 AS lead_time_score
    FROM (SELECT item_id, supplier_id, lead_time_score AS x FROM lead_time_scorecard)
),
quality_rounded AS (
    SELECT item_id, supplier_id,
           CAST(CASE WHEN x < 0 THEN -CAST(floor(-x * 1e5 + 0.5) AS BIGINT)
                     ELSE CAST(floor(x * 1e5 + 0.5) AS BIGINT) END AS DOUBLE) / 1e5 AS pass_rate_score
    FROM (SELECT item_id, supplier_id, pass_rate_score AS x FROM quality_scorecard)
),
three_factor_scorecard AS (
    SELECT p.item_id, p.supplier_id, p.price_score, l.lead_time_score, q.pass_rate_score,
           (p.price_score + l.lead_time_score + q.pass_rate_score) / 3e0 AS total_score
    FROM price_scorecard p
    JOIN lead_rounded l ON p.item_id = l.item_id AND p.supplier_id = l.supplier_id
    JOIN quality_rounded q ON p.item_id = q.item_id AND p.supplier_id = q.supplier_id
),
two_factor_scorecard AS (
    SELECT p.item_id, p.supplier_id, p.price_score, l.lead_time_score,
           (p.price_score + l.lead_time_score) / 2e0 AS total_score
    FROM price_scorecard p
    JOIN lead_rounded l ON p.item_id = l.item_id AND p.supplier_id = l.supplier_id
)
