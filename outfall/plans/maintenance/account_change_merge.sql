SELECT * FROM merged_accounts
