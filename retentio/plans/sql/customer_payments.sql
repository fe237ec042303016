SELECT a.unique_id, p.order_id, p.payment_seq, p.payment_type, p.installments, p.payment_value
FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN payments p ON p.order_id = o.order_id
