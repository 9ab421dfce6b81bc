SELECT * FROM accounts WHERE upper(rtrim(acct_status, ' ')) = 'ACTIVE'
