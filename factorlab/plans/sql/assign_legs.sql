--@uses legs
SELECT * FROM legs
