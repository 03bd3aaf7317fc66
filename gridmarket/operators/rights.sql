-- Where each firm may generate, store, ship from and sell, by market model
-- and trade regime, within the zones of its system.
WITH regimes(isolated) AS (VALUES (true), (false)),
activities(activity) AS (VALUES ('generate'), ('store'), ('ship'), ('sell')),
pool AS (
    SELECT m.model, r.isolated, 'system' AS firm, a.activity, z.system_id, z.zone
    FROM zone_registry z, regimes r, activities a, (VALUES ('least_cost'), ('stochastic')) m(model)
), firms AS (
    SELECT m.model, r.isolated, h.zone AS firm, a.activity, z.system_id, z.zone
    FROM zone_registry h JOIN zone_registry z ON z.system_id = h.system_id,
         regimes r, activities a, (VALUES ('welfare'), ('cournot')) m(model)
    WHERE CASE
        WHEN m.model = 'welfare' THEN a.activity = 'sell' OR z.zone = h.zone
        WHEN a.activity = 'generate' THEN z.zone = h.zone
        WHEN a.activity = 'sell' THEN NOT r.isolated OR z.zone = h.zone
        ELSE true END
)
SELECT system_id, model, isolated, firm, activity, zone FROM pool
UNION ALL
SELECT system_id, model, isolated, firm, activity, zone FROM firms
