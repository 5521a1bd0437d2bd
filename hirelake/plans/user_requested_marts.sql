-- The core rows that pass each request's filters, with the columns that it wants.
-- uses: raw_to_core
SELECT request_id, v.source, link,
       if(wanted IS NULL OR contains(wanted, 'name'), name, NULL) AS name,
       if(wanted IS NULL OR contains(wanted, 'company'), company, NULL) AS company,
       if(wanted IS NULL OR contains(wanted, 'location'), location, NULL) AS location,
       if(wanted IS NULL OR contains(wanted, 'salary'), salary, NULL) AS salary
FROM user_requests r
JOIN raw_to_core v
    ON (r.source IS NULL OR r.source = v.source)
    AND (r.level IS NULL OR r.level = v.level)
    AND (r.status IS NULL OR r.status = v.status)
    AND (name_has IS NULL OR contains(lower(name), lower(name_has)))
    AND (location_has IS NULL OR contains(lower(location), lower(location_has)))
    AND (r.stack IS NULL OR list_has_all(v.stack, r.stack))
    AND (date_from IS NULL OR date_created >= date_from)
    AND (date_to IS NULL OR date_created <= date_to)
