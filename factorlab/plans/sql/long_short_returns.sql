--@uses ls_returns
SELECT * FROM ls_returns
