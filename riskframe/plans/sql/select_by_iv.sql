-- Features whose information value reaches 0.02.
SELECT * FROM ({information_value}) WHERE iv >= 0.02
