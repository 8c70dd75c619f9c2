SELECT callsign, count(*) AS conflict_slots, max(addresses) AS peak_addresses,
       min(slot) AS first_slot, max(slot) AS last_slot
FROM (
    SELECT callsign, to_timestamp(floor(epoch(time_position) / 900) * 900) AS slot,
           count(DISTINCT icao24) AS addresses
    FROM flights_raw
    GROUP BY ALL
)
WHERE callsign <> '' AND slot IS NOT NULL AND addresses > 1
GROUP BY ALL
