-- The companies that would be loaded with the wanted status.
-- default wanted_status = "Active"
SELECT * FROM entities_transformed WHERE status = :wanted_status
