SELECT DISTINCT plate, seen_at, site_id FROM ${site_readings} WHERE trim(plate, ' ') <> ''
