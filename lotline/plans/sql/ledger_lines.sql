-- Each ledger line once.
-- uses: described_services
SELECT DISTINCT ON (service_id) * FROM described_services
