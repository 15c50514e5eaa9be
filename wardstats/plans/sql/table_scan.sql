-- Every row and column of the stay table.
SELECT * FROM admission
