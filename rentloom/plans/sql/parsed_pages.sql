-- Each landed page once, with its search result as JSON; that is null for a bad page.
SELECT crawl_id, page_no, fetched_at, if(json_type(found, '$.edges') = 'ARRAY', found, NULL) AS result
FROM (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.data.rentalListings') AS found
    FROM (SELECT DISTINCT * FROM listing_pages))
