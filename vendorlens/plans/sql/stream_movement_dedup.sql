-- standalone
SELECT DISTINCT * FROM movement
