SELECT log_nu, log_complemento, stretch.first_no, stretch.last_no, stretch.side
FROM (SELECT DISTINCT log_nu, log_complemento, $stretch(log_complemento) AS stretch FROM streets)
WHERE stretch IS NOT NULL
