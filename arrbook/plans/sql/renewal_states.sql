-- Each active account-month's window and flag as one state.
-- uses: renewal_accounts
SELECT *, renewal_window || '/' || intervention_flag AS state FROM renewal_accounts
