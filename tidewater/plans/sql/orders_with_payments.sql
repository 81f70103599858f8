WITH {current_orders}
SELECT c.order_id, f.pay_id, c.pay_amount AS order_pay, f.pay_amount AS flow_amount, f.pay_channel
FROM cur c LEFT JOIN (SELECT * FROM pay_flows WHERE pay_status = 'SUCCESS') f USING (order_id)
