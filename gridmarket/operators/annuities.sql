-- Annuity factor at a 5% discount rate and annualised investment per unit of
-- each capacity kind, per technology.
WITH a AS (
    SELECT *, 0.05 / (1 - power(1.05, -lifetime_years)) AS annuity FROM tech_params
)
SELECT technology, kind, lifetime_years, annuity,
       annuity * invest_per_mw AS annual_per_mw,
       annuity * invest_per_mwh AS annual_per_mwh,
       annuity * invest_per_mw_in AS annual_per_mw_in,
       annuity * invest_per_mw_out AS annual_per_mw_out
FROM a
