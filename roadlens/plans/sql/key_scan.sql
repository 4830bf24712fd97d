-- The uuid column of every landed alert.
SELECT uuid FROM alerts_landed
