WITH RECURSIVE listed AS (
    SELECT borrower_id, regexp_replace(
        unnest([cell_phone, related.cln_cell_phone, related.w1_cell_phone, related.w2_cell_phone]), '[^0-9]', '', 'g'
    ) AS digits
    FROM loan_orders
),
numbers AS (SELECT DISTINCT * FROM listed WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')),
links AS (SELECT DISTINCT a.borrower_id AS near, b.borrower_id AS far FROM numbers a JOIN numbers b USING (digits)),
reached AS (
    SELECT borrower_id, borrower_id AS origin FROM loan_orders
    UNION
    SELECT far, origin FROM reached JOIN links ON near = borrower_id WHERE origin < far
),
members AS (SELECT borrower_id, min(origin) AS group_id FROM reached GROUP BY borrower_id),
totals AS (
    SELECT group_id, count(DISTINCT borrower_id) AS group_size,
           coalesce(sum(loan_amount) FILTER (
               (business = 'phone' AND order_status = 81) OR (business = 'vehicle' AND order_status = 61)
           ), 0)::BIGINT AS group_credit
    FROM loan_orders JOIN members USING (borrower_id)
    GROUP BY group_id
)
SELECT borrower_id, group_id, group_size, group_credit FROM members JOIN totals USING (group_id)
