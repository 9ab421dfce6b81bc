SELECT * FROM accounts WHERE billing_cycle IN (SELECT unnest(cycles) FROM billing_runs)
