SELECT DISTINCT ON (seq) seq, key, ts, department, customer_id,
       CASE WHEN credit_card_number IS NOT NULL THEN
            'xxxx-xxxx-xxxx-' || right(string_split(credit_card_number, '-')[-1], 4) END AS card_masked,
       employee_id, purchase_date, zip_code, store_id, purchased_items
FROM purchases
