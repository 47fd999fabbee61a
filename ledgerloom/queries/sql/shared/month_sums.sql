sum(if(month_number = 1, booked, 0)) AS jan, sum(if(month_number = 2, booked, 0)) AS feb,
sum(if(month_number = 3, booked, 0)) AS mar, sum(if(month_number = 4, booked, 0)) AS apr,
sum(if(month_number = 5, booked, 0)) AS may, sum(if(month_number = 6, booked, 0)) AS jun,
sum(if(month_number = 7, booked, 0)) AS jul, sum(if(month_number = 8, booked, 0)) AS aug,
sum(if(month_number = 9, booked, 0)) AS sep, sum(if(month_number = 10, booked, 0)) AS oct,
sum(if(month_number = 11, booked, 0)) AS nov, sum(if(month_number = 12, booked, 0)) AS dec,
sum(coalesce(booked, 0)) AS total
