-- Directed links between distinct zones of each coupled system, per trade
-- regime: limit 0 when isolated, else 100,000 MWh per hour.
SELECT f.zone AS from_zone, t.zone AS to_zone, r.isolated, f.system_id,
       CASE WHEN r.isolated THEN 0.0 ELSE 100000.0 END AS limit_mwh
FROM zone_registry f
JOIN zone_registry t ON t.system_id = f.system_id AND t.zone <> f.zone
CROSS JOIN (VALUES (true), (false)) r(isolated)
